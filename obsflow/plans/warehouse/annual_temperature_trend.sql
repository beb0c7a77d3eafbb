WITH observations AS (SELECT * FROM surface_obs)
{{trend_of_observations}}
