SELECT tm_kst::date AS obs_date, stn_id, stn_ko, tw_c AS sea_temp, nullif(ta_c, -99) AS air_temp
FROM marine_obs
WHERE (tw_c = -99 AND ta_c = -99) IS NOT TRUE
