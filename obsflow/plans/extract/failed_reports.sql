WITH {{parsed_reports}}
SELECT response_id, run_id, feed, tm, reason,
       bool_or(reason IS NULL) OVER (PARTITION BY run_id, tm) AS recovered
FROM reports
QUALIFY reason IS NOT NULL
