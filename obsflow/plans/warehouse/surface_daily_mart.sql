SELECT {{surface_mart_columns}}
FROM surface_obs LEFT JOIN surface_stations ON stn = stn_id
