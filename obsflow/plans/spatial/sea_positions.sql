{{sea_readings}}, sea_positions AS (
    SELECT stn_id, stn_ko, lat_deg AS lat, lon_deg AS lon
    FROM sea_readings
    WHERE abs(lat_deg) <= 90 AND abs(lon_deg) <= 180
    QUALIFY row_number() OVER (PARTITION BY stn_id ORDER BY tm_kst DESC) = 1
)
