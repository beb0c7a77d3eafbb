WITH {{parsed_reports}}
SELECT response_id, row_no, network,
       record[list_position(names, 'STN_ID')] AS stn_id,
       record[list_position(names, 'LON_degee')] AS lon,
       record[list_position(names, 'LAT_degree')] AS lat,
       record[list_position(names, 'STN_KO')] AS stn_ko,
       record[list_position(names, 'STN_EN')] AS stn_en,
       record[list_position(names, 'FCT_ID')] AS fct_id,
       (len(record) - len(names))::int AS surplus
FROM report_rows
WHERE feed = 'stations'
