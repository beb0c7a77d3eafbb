WITH {{parsed_reports}}
SELECT feed, tm AS slot, response_id, len(records) AS data_lines, count(*) OVER (PARTITION BY feed, tm) AS writes
FROM reports
WHERE reason IS NULL AND feed <> 'stations' AND tm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, tm ORDER BY fetched_at DESC, response_id DESC) = 1
