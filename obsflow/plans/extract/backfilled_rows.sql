{{planned_slots}}, {{parsed_reports}}, first_answers AS (
    SELECT s.*, r.response_id, if(r.response_id IS NULL, 'no_answer', r.reason) AS reason
    FROM slots s LEFT JOIN reports r ON r.run_id = s.run_id AND r.tm = s.slot
    QUALIFY row_number() OVER (PARTITION BY s.run_id, s.slot ORDER BY r.fetched_at, r.response_id) = 1
), backfilled AS (
    SELECT kept.run_id, report_rows.*
    FROM (
        SELECT * FROM first_answers
        QUALIFY count(reason) OVER (PARTITION BY run_id ORDER BY request_no) = 0) kept
    JOIN report_rows USING (response_id)
)
