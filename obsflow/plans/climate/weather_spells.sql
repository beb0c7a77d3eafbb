WITH {{station_days}}, kinds AS (
    SELECT stn, tm, 'heat' AS kind, ta_max AS value FROM station_days WHERE ta_max BETWEEN 33 AND 60
    UNION ALL SELECT stn, tm, 'cold', ta_min FROM station_days WHERE ta_min BETWEEN -60 AND -12
    UNION ALL SELECT stn, tm, 'dry', NULL FROM station_days WHERE rn_d99 >= 0 AND rn_d99 < 1
)
SELECT stn, kind, min(tm) AS first_day, max(tm) AS last_day, count(*)::int AS days,
       if(kind = 'heat', max(value), min(value)) AS peak
FROM (SELECT *, tm - row_number() OVER (PARTITION BY stn, kind ORDER BY tm)::int AS run FROM kinds)
GROUP BY stn, kind, run
HAVING count(*) >= if(kind = 'dry', 10, 2)
