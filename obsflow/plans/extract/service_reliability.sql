WITH {{parsed_reports}}
SELECT feed, date_trunc('month', fetched_at)::date AS month, count(*) AS attempts,
       count(*) FILTER (reason IS NULL) AS intact,
       count(*) FILTER (reason = 'no_answer') AS no_answer,
       count(*) FILTER (reason = 'http_error') AS http_error,
       count(*) FILTER (reason = 'no_header') AS no_header,
       count(*) FILTER (reason = 'repeated_name') AS repeated_name,
       count(*) FILTER (reason = 'short_line') AS short_line
FROM reports
GROUP BY ALL
