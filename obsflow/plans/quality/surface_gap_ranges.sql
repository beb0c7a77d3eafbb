WITH calendar AS (
    SELECT stn, unnest(generate_series(min(tm), max(tm), INTERVAL 1 DAY))::date AS tm
    FROM surface_obs
    WHERE stn IS NOT NULL
    GROUP BY stn
), missing AS (
    SELECT *, tm - row_number() OVER (PARTITION BY stn ORDER BY tm)::int AS gap
    FROM calendar ANTI JOIN surface_obs USING (stn, tm)
)
SELECT stn, min(tm) AS gap_start, max(tm) AS gap_end, count(*)::int AS days
FROM missing
GROUP BY stn, gap
