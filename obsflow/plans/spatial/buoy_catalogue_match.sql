WITH {{sea_positions}}, entries AS (
    SELECT DISTINCT stn_id, stn_ko, lat_degree AS lat, lon_degree AS lon
    FROM buoy_stations
    WHERE abs(lat_degree) <= 90 AND abs(lon_degree) <= 180
)
SELECT stn_id, a.stn_ko, count(b.lat) OVER (PARTITION BY stn_id)::int AS candidates,
       b.stn_ko AS catalogue_name, if(b.lat IS NULL, NULL, {{great_circle_km}}) AS distance_km,
       coalesce(a.stn_ko = b.stn_ko, false) AS same_name
FROM sea_positions a LEFT JOIN entries b USING (stn_id)
QUALIFY row_number() OVER (PARTITION BY stn_id ORDER BY distance_km, b.lat, b.lon, b.stn_ko NULLS LAST) = 1
