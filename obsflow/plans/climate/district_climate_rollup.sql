WITH {{station_days}}, days AS (
    SELECT stn, year(tm)::int AS year, ta_avg,
           coalesce((SELECT min(fct_id) FROM surface_stations WHERE stn_id = stn), 'unknown') AS district,
           unnest(['district_year', 'district', 'year', 'all']) AS level
    FROM station_days
    WHERE abs(ta_avg) <= 60
)
SELECT level, if(level LIKE 'district%', district, NULL) AS district, if(level LIKE '%year', year, NULL) AS year,
       count(DISTINCT stn) AS stations, count(*) AS station_days, avg(ta_avg) AS mean_temp
FROM days
GROUP BY 1, 2, 3
