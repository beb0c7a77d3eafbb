SELECT {{marine_mart_columns}}
FROM marine_obs
