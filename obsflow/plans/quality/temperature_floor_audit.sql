WITH classed AS (
    SELECT year(tm)::int AS year, [ta_max, ta_avg, ta_min] AS temperatures,
           CASE WHEN list_count(temperatures) < 3 THEN 1
                WHEN list_contains(temperatures, -99) THEN 2
                WHEN list_min(temperatures) < -20 THEN 3
                WHEN list_max(temperatures) > 60 THEN 4
                ELSE 5 END AS class
    FROM surface_obs
)
SELECT year, count(*) AS total,
       count(*) FILTER (class = 1) AS dropped_null,
       count(*) FILTER (class = 2) AS dropped_marker,
       count(*) FILTER (class = 3) AS dropped_cold,
       count(*) FILTER (class = 4) AS kept_impossible,
       count(*) FILTER (class = 5) AS kept_plausible
FROM classed
GROUP BY year
