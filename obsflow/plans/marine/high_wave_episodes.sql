WITH {{sea_readings}}, high AS (
    SELECT *, tm_kst > lag(tm_kst) OVER (PARTITION BY stn_id ORDER BY tm_kst) + INTERVAL 6 HOURS AS after_lull
    FROM sea_readings
    WHERE wh_m BETWEEN 3 AND 30
)
SELECT stn_id, min(tm_kst) AS first_at, max(tm_kst) AS last_at, count(*) AS readings,
       max(wh_m) AS peak_wave, first(tm_kst ORDER BY wh_m DESC, tm_kst) AS peak_at,
       max(ws_gst) FILTER (ws_gst BETWEEN 0 AND 100) AS peak_gust
FROM (SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY stn_id ORDER BY tm_kst) AS episode FROM high)
GROUP BY stn_id, episode
