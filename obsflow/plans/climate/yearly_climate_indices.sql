WITH {{station_days}}
SELECT stn, year(tm)::int AS year, count(*)::int AS days,
       count(*) FILTER (ta_min >= -60 AND ta_min < 0)::int AS frost_days,
       count(*) FILTER (ta_min BETWEEN 25 AND 60)::int AS tropical_nights,
       count(*) FILTER (ta_max BETWEEN 33 AND 60)::int AS hot_days,
       count(*) FILTER (rn_d99 >= 80)::int AS heavy_rain_days,
       sum(greatest(18 - ta_avg, 0)) FILTER (abs(ta_avg) <= 60) AS heating_degree_days,
       sum(greatest(ta_avg - 18, 0)) FILTER (abs(ta_avg) <= 60) AS cooling_degree_days
FROM station_days
GROUP BY ALL
