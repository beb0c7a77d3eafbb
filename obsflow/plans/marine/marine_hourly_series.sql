WITH {{sea_readings}}, legs AS (
    SELECT stn_id, tm_kst, pa_hpa, lead(tm_kst) OVER in_time AS next_at, lead(pa_hpa) OVER in_time AS next_hpa
    FROM sea_readings
    WHERE pa_hpa BETWEEN 850 AND 1100
    WINDOW in_time AS (PARTITION BY stn_id ORDER BY tm_kst)
)
SELECT stn_id, tm_kst AS hour_at, pa_hpa, false AS interpolated
FROM legs
WHERE tm_kst = date_trunc('hour', tm_kst)
UNION ALL
SELECT stn_id, hour_at, pa_hpa + (next_hpa - pa_hpa) * epoch(hour_at - tm_kst) / epoch(next_at - tm_kst), true
FROM (SELECT *, date_trunc('hour', tm_kst) + to_hours(unnest([1, 2, 3])) AS hour_at FROM legs)
WHERE hour_at < next_at AND next_at <= tm_kst + INTERVAL 3 HOURS
