WITH {{snapshot_lines}}, headers AS (
    SELECT feed, column_name, count(*) AS files,
           min(list_position(names, column_name)) AS min_position,
           max(list_position(names, column_name)) AS max_position
    FROM (SELECT feed, lines[1] AS names, unnest(list_distinct(lines[1])) AS column_name FROM snapshots)
    GROUP BY ALL
), cells AS (
    SELECT feed, column_name, nullif(record[list_position(names, column_name)], '') AS value,
           [value, value] AS texts, ['double', 'bigint'] AS types
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM snapshot_lines)
), counted AS (
    SELECT feed, column_name, count(value) AS filled, count(*) - count(value) AS blank,
           min({{first_bad_field}}) AS misfit
    FROM cells
    GROUP BY ALL
)
SELECT headers.*, coalesce(filled, 0) AS filled, coalesce(blank, 0) AS blank,
       CASE WHEN misfit = 1 THEN 'string' WHEN misfit = 2 THEN 'double' WHEN filled > 0 THEN 'bigint' END
           AS inferred_type
FROM headers LEFT JOIN counted USING (feed, column_name)
