WITH {{sea_readings}}, valid AS (
    SELECT stn_id, tm_kst, 'tw_c' AS measure, tw_c AS value FROM sea_readings WHERE tw_c BETWEEN -5 AND 40
    UNION ALL SELECT stn_id, tm_kst, 'ta_c', ta_c FROM sea_readings WHERE ta_c BETWEEN -60 AND 60
    UNION ALL SELECT stn_id, tm_kst, 'pa_hpa', pa_hpa FROM sea_readings WHERE pa_hpa BETWEEN 850 AND 1100
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY stn_id, measure ORDER BY tm_kst)
           - row_number() OVER (PARTITION BY stn_id, measure, value ORDER BY tm_kst) AS run
    FROM valid
)
SELECT stn_id, measure, min(tm_kst) AS first_at, max(tm_kst) AS last_at, value AS stuck_value, count(*) AS readings
FROM runs
GROUP BY stn_id, measure, value, run
HAVING readings >= 12 AND last_at >= first_at + INTERVAL 6 HOURS
