WITH {{station_days}}, calendar AS (
    SELECT stn, unnest(generate_series(min(tm), max(tm), INTERVAL 1 DAY))::date AS tm
    FROM station_days
    GROUP BY stn
), arrivals AS (
    SELECT stn, tm, min(fetched_at)::date AS arrived FROM surface_obs GROUP BY ALL
)
SELECT stn, year(tm)::int AS year,
       count(*)::int AS expected_days,
       count(arrived)::int AS reported_days,
       count(*) FILTER (ta_avg BETWEEN -60 AND 60)::int AS usable_days,
       count(*) FILTER (arrived - tm > 1)::int AS late_days,
       usable_days / expected_days AS completeness
FROM calendar LEFT JOIN station_days USING (stn, tm) LEFT JOIN arrivals USING (stn, tm)
GROUP BY stn, year(tm)
