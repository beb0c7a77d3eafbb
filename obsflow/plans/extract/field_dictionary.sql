WITH {{parsed_reports}}, described AS (
    SELECT feed, response_id, fetched_at,
           unnest([comments[i] FOR i IN if(feed = 'surface', range(5, n - 5), range(6, n - 2))]) AS entry
    FROM reports
    WHERE reason IS NULL AND feed <> 'stations'
), entries AS (
    SELECT feed, response_id,
           split_part(entry, '.', 1)::int AS ordinal,
           trim(entry[instr(entry, '.') + 1:instr(entry, ':') - 1], ' ') AS field,
           trim(entry[instr(entry, ':') + 1:], ' ') AS description,
           rank() OVER (PARTITION BY feed ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_latest
    FROM described
    WHERE regexp_matches(entry, '^\d{1,9}\. +[^ \t:]+ *:')
)
SELECT feed, ordinal, field, description, count(DISTINCT response_id) AS reports, bool_or(is_latest) AS is_current
FROM entries
GROUP BY ALL
