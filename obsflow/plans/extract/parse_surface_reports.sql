WITH {{parsed_reports}}
SELECT response_id, row_no, generate_subscripts(names, 1)::int AS field_no,
       unnest(names) AS field, nullif(unnest(record[:len(names)]), '') AS field_value
FROM report_rows
WHERE feed = 'surface'
