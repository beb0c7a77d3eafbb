WITH {{sea_readings}}, cleaned AS (
    SELECT abs(lon_deg) <= 180 AND abs(lat_deg) <= 90 AS placed,
           tm_kst, stn_id, stn_ko,
           if(placed, lon_deg, NULL) AS lon_deg,
           if(placed, lat_deg, NULL) AS lat_deg,
           if(wh_m BETWEEN 0 AND 30, wh_m, NULL) AS wh_m,
           if(wd_deg BETWEEN 0 AND 360, wd_deg, NULL) AS wd_deg,
           if(ws_m_s BETWEEN 0 AND 100, ws_m_s, NULL) AS ws_m_s,
           if(ws_gst BETWEEN 0 AND 100, ws_gst, NULL) AS ws_gst,
           if(tw_c BETWEEN -5 AND 40, tw_c, NULL) AS tw_c,
           if(ta_c BETWEEN -60 AND 60, ta_c, NULL) AS ta_c,
           if(pa_hpa BETWEEN 850 AND 1100, pa_hpa, NULL) AS pa_hpa,
           if(hm_percent BETWEEN 0 AND 100, hm_percent, NULL) AS hm_percent,
           list_count([{{marine_measures}}]) AS filled
    FROM sea_readings
)
SELECT * EXCLUDE (placed, filled), (filled - list_count([{{marine_measures}}]))::int AS cleared
FROM cleaned
