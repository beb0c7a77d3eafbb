WITH {{snapshot_lines}}
SELECT {{marine_as_typed}}
FROM (SELECT {{marine_days_by_name}} AS texts, {{marine_types}} AS types FROM snapshot_lines WHERE feed = 'marine')
WHERE {{first_bad_field}} IS NULL
