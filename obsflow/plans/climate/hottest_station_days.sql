WITH {{station_days}}
SELECT year(tm)::int AS year,
       row_number() OVER (PARTITION BY year(tm) ORDER BY ta_max DESC, tm, stn)::int AS place,
       stn, (SELECT min(stn_ko) FROM surface_stations WHERE stn_id = stn) AS station_name, tm, ta_max
FROM station_days
WHERE abs(ta_max) <= 60
QUALIFY place <= 10
