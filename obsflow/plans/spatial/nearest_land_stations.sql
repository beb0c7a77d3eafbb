WITH {{sea_positions}}, {{land_positions}}
SELECT stn_id, row_number() OVER (PARTITION BY stn_id ORDER BY distance_km, land_stn)::int AS place,
       land_stn, distance_km
FROM (SELECT stn_id, stn AS land_stn, {{great_circle_km}} AS distance_km FROM sea_positions a, land_positions b)
QUALIFY place <= 3
