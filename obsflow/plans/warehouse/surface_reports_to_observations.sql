WITH {{parsed_reports}}
SELECT {{surface_as_typed}}, fetched_at
FROM (
    SELECT {{surface_by_name}} AS texts, {{surface_types}} AS types, fetched_at
    FROM report_rows JOIN api_responses USING (response_id, feed)
    WHERE feed = 'surface')
WHERE {{first_bad_field}} IS NULL
