sea_readings AS (
    SELECT * FROM marine_obs
    WHERE stn_id IS NOT NULL AND tm_kst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stn_id, tm_kst ORDER BY fetched_at DESC) = 1
)
