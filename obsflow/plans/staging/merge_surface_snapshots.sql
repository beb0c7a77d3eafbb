WITH {{snapshot_lines}}
SELECT {{surface_as_text}}
FROM (SELECT {{surface_by_name}} AS texts FROM snapshot_lines WHERE feed = 'surface')
