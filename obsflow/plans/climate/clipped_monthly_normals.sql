WITH RECURSIVE {{station_days}}, passes AS (
    SELECT stn, month(tm)::int AS month, count(*) AS total, list(ta_avg) AS remaining, 0 AS pass
    FROM station_days
    WHERE ta_avg <> -99
    GROUP BY stn, month(tm)
    UNION ALL
    SELECT stn, month, total, inliers, pass + 1
    FROM (
        SELECT *, [t FOR t IN remaining IF abs(t - mean) <= 3 * spread + 1e-9] AS inliers
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS spread FROM passes))
    WHERE len(inliers) < len(remaining)
)
SELECT stn, month, len(remaining) AS kept, total - kept AS removed, pass AS rounds,
       list_avg(remaining) AS normal, list_stddev_pop(remaining) AS deviation
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY stn, month)
