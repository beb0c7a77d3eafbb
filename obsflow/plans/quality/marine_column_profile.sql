SELECT year(tm_kst)::int AS year, measure,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value = -99) AS marker_count,
       count(*) FILTER (value <> -99) AS value_count,
       min(value) FILTER (value <> -99) AS min_value,
       max(value) FILTER (value <> -99) AS max_value,
       avg(value) FILTER (value <> -99) AS mean_value,
       count(DISTINCT stn_id) FILTER (value <> -99) AS stations
FROM marine_obs UNPIVOT INCLUDE NULLS (value FOR measure IN ({{marine_measures}}))
WHERE tm_kst IS NOT NULL
GROUP BY ALL
