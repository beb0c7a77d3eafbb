tm AS obs_date, stn AS station_id, stn_ko AS station_name, lon_degree AS lon, lat_degree AS lat,
ta_avg AS avg_temp, ta_max AS high_temp, ta_min AS low_temp, hm_avg AS humidity, rn_d99 AS rainfall
