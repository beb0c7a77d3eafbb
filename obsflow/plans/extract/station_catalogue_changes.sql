WITH {{parsed_reports}}, catalogues AS (
    SELECT r.network, response_id,
           lag(response_id) OVER (PARTITION BY r.network ORDER BY fetched_at, response_id)
               AS previous_response_id
    FROM reports r JOIN fetch_runs USING (run_id)
    WHERE r.feed = 'stations' AND r.network IS NOT NULL AND reason IS NULL
      AND (stn_list IS NULL OR stn_list IN ('', '0'))
), described AS (
    SELECT response_id, record[list_position(names, 'STN_ID')] AS stn_id,
           list_sort(list(DISTINCT [coalesce(record[list_position(names, header)], '')
                                    FOR header IN ['LON_degee', 'LAT_degree', 'STN_KO']])) AS description
    FROM report_rows
    GROUP BY ALL
), later AS (
    SELECT c.*, stn_id, description FROM catalogues c JOIN described USING (response_id)
    WHERE previous_response_id IS NOT NULL
), earlier AS (
    SELECT c.*, stn_id, description FROM catalogues c JOIN described d ON d.response_id = previous_response_id
)
SELECT network, response_id, previous_response_id, stn_id,
       CASE WHEN earlier.description IS NULL THEN 'added'
            WHEN later.description IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM later FULL JOIN earlier USING (network, response_id, previous_response_id, stn_id)
WHERE later.description IS DISTINCT FROM earlier.description
