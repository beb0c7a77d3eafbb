WITH {{station_days}}
SELECT {{surface_mart_columns}}
FROM station_days LEFT JOIN surface_stations ON stn = stn_id
