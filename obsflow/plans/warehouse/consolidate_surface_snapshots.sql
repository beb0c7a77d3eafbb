WITH {{snapshot_lines}}
SELECT {{surface_as_typed}}
FROM (SELECT {{surface_by_name}} AS texts, {{surface_types}} AS types FROM snapshot_lines WHERE feed = 'surface')
WHERE {{first_bad_field}} IS NULL
