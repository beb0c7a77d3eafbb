SELECT stn_id, max(tm_kst) AS last_seen,
       last(wh_m ORDER BY tm_kst, fetched_at) FILTER (wh_m BETWEEN 0 AND 30) AS wh_m,
       max(tm_kst) FILTER (wh_m BETWEEN 0 AND 30) AS wave_at,
       last(ws_m_s ORDER BY tm_kst, fetched_at) FILTER (ws_m_s BETWEEN 0 AND 100) AS ws_m_s,
       max(tm_kst) FILTER (ws_m_s BETWEEN 0 AND 100) AS wind_at,
       last(tw_c ORDER BY tm_kst, fetched_at) FILTER (tw_c BETWEEN -5 AND 40) AS tw_c,
       max(tm_kst) FILTER (tw_c BETWEEN -5 AND 40) AS sea_temp_at
FROM marine_obs
WHERE stn_id IS NOT NULL AND tm_kst IS NOT NULL
GROUP BY stn_id
