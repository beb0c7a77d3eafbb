WITH {{station_days}}, anomalies AS (
    SELECT stn, tm, ta_avg - avg(ta_avg) OVER (PARTITION BY stn, month(tm)) AS anomaly
    FROM station_days
    WHERE abs(ta_avg) <= 60
)
SELECT stn, count(*) AS days, min(tm) AS first_day, max(tm) AS last_day,
       regr_slope(anomaly, tm - DATE '1970-01-01') * 3652.5 AS per_decade
FROM anomalies
GROUP BY stn
HAVING last_day - first_day >= 730
