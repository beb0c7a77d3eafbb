SELECT stn,
       count(*) FILTER (observed) AS obs_rows,
       count(*) FILTER (NOT observed) AS catalogue_rows,
       obs_rows * greatest(catalogue_rows, 1) AS mart_rows,
       min(tm) AS first_day, max(tm) AS last_day,
       CASE WHEN obs_rows = 0 THEN 'silent' WHEN catalogue_rows = 0 THEN 'unlisted'
            WHEN catalogue_rows > 1 THEN 'multiplied' ELSE 'ok' END AS finding
FROM (SELECT stn, tm, true AS observed FROM surface_obs UNION ALL SELECT stn_id, NULL, false FROM surface_stations)
WHERE stn IS NOT NULL
GROUP BY stn
