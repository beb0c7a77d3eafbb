WITH ranges AS (
    SELECT 'surface' AS feed, NULL::varchar AS network,
           strftime(gap_start, '%Y%m%d') AS start_text, strftime(gap_end, '%Y%m%d') AS end_text,
           string_agg(stn::varchar, ':' ORDER BY stn) AS stn_list
    FROM ({{surface_gap_ranges}})
    GROUP BY gap_start, gap_end, floor(stn / 100)
)
SELECT ('0x' || md5(concat_ws('|', feed, start_text, end_text, stn_list))[:15])::bigint AS run_id, *,
       (SELECT max(fetched_at) FROM surface_obs) AS submitted_at
FROM ranges
