WITH {{parsed_reports}}
SELECT response_id, row_no, slot, {{marine_as_text}}, (len(record) - len(names))::int AS surplus
FROM (SELECT *, {{marine_by_name}} AS texts FROM report_rows WHERE feed = 'marine')
