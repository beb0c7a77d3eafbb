WITH {{parsed_reports}}, latest AS (
    SELECT response_id FROM reports
    WHERE feed = 'stations' AND network IS NOT NULL AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY network ORDER BY fetched_at DESC, response_id DESC) = 1
), cells AS (
    SELECT network, row_no, unnest(names) AS field, unnest(record[:len(names)]) AS field_value, response_id
    FROM report_rows JOIN latest USING (response_id)
)
SELECT * FROM cells WHERE NOT (network = 'SFC' AND field = 'BASIN')
