SELECT obs_date,
       count(*) FILTER (on_land) AS land_rows,
       avg(avg_temp) FILTER (avg_temp BETWEEN -60 AND 60) AS land_temp,
       count(*) FILTER (NOT on_land) AS sea_rows,
       avg(sea_temp) FILTER (sea_temp BETWEEN -5 AND 40) AS sea_temp
FROM (
    SELECT *, true AS on_land FROM ({{surface_daily_mart}})
    UNION ALL BY NAME
    SELECT *, false AS on_land FROM ({{marine_daily_mart}}))
WHERE obs_date IS NOT NULL
GROUP BY obs_date
