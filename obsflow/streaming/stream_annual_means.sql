SELECT year(tm)::int AS year, count(*) AS observations,
       avg(ta_max) AS high_temp, avg(ta_avg) AS avg_temp, avg(ta_min) AS low_temp
FROM surface_obs
WHERE ta_max >= -20 AND ta_avg >= -20 AND ta_min >= -20
GROUP BY ALL
