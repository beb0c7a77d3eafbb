run_bounds AS (
    SELECT *,
           if(feed = 'surface', 8, 12) AS digits,
           if(contains(start_text, '-'), '\d{4}(-\d\d)+', '\d+') AS form,
           [if(regexp_full_match(bound, form) AND length(replace(bound, '-', '')) = digits AND bound >= '0001',
               try_strptime(rpad(replace(bound, '-', ''), 12, '0'), '%Y%m%d%H%M'), NULL)
            FOR bound IN [start_text, end_text]] AS bounds
    FROM fetch_runs
    WHERE feed IN ('surface', 'marine')
), slots AS (
    SELECT run_id, feed, stn_list, strftime(slot_at, '%Y%m%d%H%M')[:digits] AS slot,
           row_number() OVER (PARTITION BY run_id ORDER BY slot_at)::int AS request_no
    FROM (SELECT *, unnest(generate_series(bounds[1], bounds[2], INTERVAL 24 HOURS)) AS slot_at FROM run_bounds)
)
