WITH heard AS (
    SELECT stn_id, tm_kst AS last_heard,
           lead(tm_kst) OVER (PARTITION BY stn_id ORDER BY tm_kst) AS heard_again,
           max(tm_kst) OVER () AS newest
    FROM (SELECT DISTINCT stn_id, tm_kst FROM marine_obs WHERE stn_id IS NOT NULL AND tm_kst IS NOT NULL)
)
SELECT stn_id, last_heard, heard_again, date_sub('minute', last_heard, coalesce(heard_again, newest)) AS minutes
FROM heard
WHERE coalesce(heard_again, newest) > last_heard + INTERVAL 48 HOURS
