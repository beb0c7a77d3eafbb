WITH versions AS (
    SELECT DISTINCT stn, tm, fetched_at,
           unnest(['ta_avg', 'ta_max', 'ta_min', 'hm_avg', 'rn_d99']) AS measure,
           unnest([ta_avg, ta_max, ta_min, hm_avg, rn_d99]) AS new_value
    FROM surface_obs
    WHERE stn IS NOT NULL AND tm IS NOT NULL
)
SELECT stn, tm, fetched_at, measure,
       lag(fetched_at) OVER fetches AS previous_fetched_at, lag(new_value) OVER fetches AS old_value, new_value
FROM versions
WINDOW fetches AS (PARTITION BY stn, tm, measure ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
