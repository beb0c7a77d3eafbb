WITH {{station_days}}
SELECT stn, date_trunc('month', tm)::date AS month, count(*)::int AS days,
       avg(ta_avg) FILTER (abs(ta_avg) <= 60) AS mean_temp,
       max(ta_max) FILTER (abs(ta_max) <= 60) AS highest_temp,
       first(tm ORDER BY ta_max DESC, tm) FILTER (abs(ta_max) <= 60) AS highest_day,
       min(ta_min) FILTER (abs(ta_min) <= 60) AS lowest_temp,
       avg(hm_avg) FILTER (hm_avg BETWEEN 0 AND 100) AS humidity,
       sum(rn_d99) FILTER (rn_d99 >= 0) AS rainfall,
       count(*) FILTER (rn_d99 >= 1)::int AS wet_days
FROM station_days
GROUP BY ALL
