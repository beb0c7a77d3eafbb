WITH {{backfilled_rows}}
SELECT run_id, slot, row_no, {{marine_as_text}}
FROM (SELECT *, {{marine_by_name}} AS texts FROM backfilled WHERE feed = 'marine')
