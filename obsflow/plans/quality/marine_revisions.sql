WITH versions AS (
    SELECT DISTINCT stn_id, tm_kst, fetched_at,
           unnest(['tw_c', 'ta_c', 'hm_percent']) AS measure, unnest([tw_c, ta_c, hm_percent]) AS new_value
    FROM marine_obs
    WHERE stn_id IS NOT NULL AND tm_kst IS NOT NULL
)
SELECT stn_id, tm_kst, fetched_at, measure,
       lag(fetched_at) OVER fetches AS previous_fetched_at, lag(new_value) OVER fetches AS old_value, new_value
FROM versions
WINDOW fetches AS (PARTITION BY stn_id, tm_kst, measure ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
