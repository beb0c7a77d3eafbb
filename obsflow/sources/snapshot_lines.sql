snapshots AS (
    SELECT file_path, split_part(file_path, '/', 2) AS feed,
           [{{csv_fields}}
            FOR line_text IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
            IF line_text <> ''] AS lines
    FROM snapshot_files
    WHERE regexp_full_match(file_path, '[^/]+/(surface|marine)/[^/]+\.csv')
), snapshot_lines AS (
    SELECT file_path, feed, lines[1] AS names,
           unnest(lines[2:]) AS record, generate_subscripts(lines[2:], 1)::int AS row_no
    FROM snapshots
)
