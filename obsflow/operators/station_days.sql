station_days AS (
    SELECT * FROM surface_obs
    WHERE stn IS NOT NULL AND tm IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stn, tm ORDER BY fetched_at DESC) = 1
)
