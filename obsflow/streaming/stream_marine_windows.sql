SELECT stn_id, window_start, count(*) AS arrivals,
       max(wh_m) FILTER (wh_m BETWEEN 0 AND 30) AS max_wave,
       max(ws_gst) FILTER (ws_gst BETWEEN 0 AND 100) AS max_gust,
       min(pa_hpa) FILTER (pa_hpa BETWEEN 850 AND 1100) AS min_pressure
FROM (
    SELECT *, tm_kst::date + to_hours(hour(tm_kst) // 3 * 3 - unnest([0, 3])) AS window_start
    FROM marine_obs
    WHERE stn_id IS NOT NULL AND tm_kst IS NOT NULL)
GROUP BY ALL
