WITH {{sea_readings}}, {{station_days}}, {{land_positions}}, sea_days AS (
    SELECT stn_id, tm_kst::date AS obs_date, avg(tw_c) AS sea_temp,
           arg_max(lat_deg, tm_kst) AS lat, arg_max(lon_deg, tm_kst) AS lon
    FROM sea_readings
    WHERE tw_c BETWEEN -5 AND 40 AND abs(lat_deg) <= 90 AND abs(lon_deg) <= 180
    GROUP BY ALL
)
SELECT stn_id, obs_date, stn AS land_stn, {{great_circle_km}} AS distance_km,
       sea_temp, ta_avg AS land_temp, sea_temp - ta_avg AS contrast
FROM sea_days a JOIN station_days ON tm = obs_date JOIN land_positions b USING (stn)
WHERE abs(ta_avg) <= 60 AND distance_km <= 30
QUALIFY row_number() OVER (PARTITION BY stn_id, obs_date ORDER BY distance_km, stn) = 1
