WITH {{backfilled_rows}}
SELECT run_id, slot, row_no, {{surface_as_text}}
FROM (SELECT *, {{surface_by_name}} AS texts FROM backfilled WHERE feed = 'surface')
