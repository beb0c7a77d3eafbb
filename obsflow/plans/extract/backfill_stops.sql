WITH {{backfilled_rows}}
SELECT run_id, feed, request_no AS failed_no, slot AS failed_slot, reason
FROM first_answers
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY request_no) = 1
