WITH {{sea_readings}}, days AS (
    SELECT stn_id, tm_kst::date AS day, avg(tw_c) AS daily
    FROM sea_readings
    WHERE tw_c BETWEEN -5 AND 40
    GROUP BY ALL
)
SELECT year(day)::int AS year, count(DISTINCT stn_id) AS stations, count(*) AS station_days,
       avg(daily) AS sea_temp, coalesce(sea_temp - lag(avg(daily)) OVER (ORDER BY year(day)), 0) AS sea_change
FROM days
GROUP BY year(day)
