WITH {{station_days}}, days AS (
    SELECT stn, tm, ta_avg, dayofyear(tm) AS place FROM station_days WHERE abs(ta_avg) <= 60
)
SELECT d.stn, d.tm, d.ta_avg, count(*) AS basis, avg(other.ta_avg) AS normal, d.ta_avg - normal AS anomaly
FROM days d JOIN days other ON other.stn = d.stn AND abs(other.place - d.place) NOT BETWEEN 8 AND 358
GROUP BY d.stn, d.tm, d.ta_avg
