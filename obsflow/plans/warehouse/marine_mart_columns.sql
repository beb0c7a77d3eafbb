tm_kst::date AS obs_date, stn_id AS station_id, stn_ko AS station_name, lon_deg AS lon, lat_deg AS lat,
tw_c AS sea_temp, ta_c AS air_temp, hm_percent AS humidity
