land_positions AS (
    SELECT stn_id AS stn, lat_degree AS lat, lon_degree AS lon
    FROM surface_stations
    WHERE stn_id IS NOT NULL AND abs(lat_degree) <= 90 AND abs(lon_degree) <= 180
    QUALIFY row_number() OVER (PARTITION BY stn_id ORDER BY lat_degree, lon_degree) = 1
)
