WITH {{parsed_reports}}, lines AS (
    SELECT {{marine_days_by_name}} AS texts, {{marine_types}} AS types, fetched_at,
           record[list_position(names, 'TM_KST')] AS stamp
    FROM report_rows JOIN api_responses USING (response_id, feed)
    WHERE feed = 'marine' AND regexp_full_match(stamp, '\d{8}([01]\d|2[0-3])[0-5]\d')
)
SELECT * EXCLUDE (stamp) REPLACE (strptime(stamp, '%Y%m%d%H%M') AS tm_kst)
FROM (SELECT {{marine_as_typed}}, fetched_at, stamp FROM lines WHERE {{first_bad_field}} IS NULL)
