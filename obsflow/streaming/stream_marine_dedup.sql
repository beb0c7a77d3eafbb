SELECT * FROM marine_obs
WHERE stn_id IS NOT NULL AND fetched_at <= tm_kst + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY stn_id, tm_kst ORDER BY fetched_at) = 1
