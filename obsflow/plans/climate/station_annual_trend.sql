WITH {{station_days}}
SELECT stn, year(tm)::int AS year,
       round(avg(ta_max)::decimal(38, 10), 2)::double AS high_temp,
       round(avg(ta_avg)::decimal(38, 10), 2)::double AS avg_temp,
       round(avg(ta_min)::decimal(38, 10), 2)::double AS low_temp,
       round((avg(ta_max) - lag(avg(ta_max), 1, avg(ta_max)) OVER years)::decimal(38, 10), 2)::double
           AS high_change,
       round((avg(ta_avg) - lag(avg(ta_avg), 1, avg(ta_avg)) OVER years)::decimal(38, 10), 2)::double
           AS avg_change,
       round((avg(ta_min) - lag(avg(ta_min), 1, avg(ta_min)) OVER years)::decimal(38, 10), 2)::double
           AS low_change,
       count(*)::int AS days
FROM station_days
WHERE ta_max >= -20 AND ta_avg >= -20 AND ta_min >= -20
GROUP BY stn, year(tm)
WINDOW years AS (PARTITION BY stn ORDER BY year(tm))
