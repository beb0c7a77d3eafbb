WITH {{snapshot_lines}}
SELECT {{marine_as_text}}
FROM (SELECT {{marine_days_by_name}} AS texts FROM snapshot_lines WHERE feed = 'marine')
