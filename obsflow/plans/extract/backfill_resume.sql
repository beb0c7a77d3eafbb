WITH {{planned_slots}}, {{parsed_reports}}, attempts AS (
    SELECT run_id, tm AS slot, reason, len(records) AS data_lines
    FROM reports
    QUALIFY count(*) FILTER (reason IS NULL) OVER (
        PARTITION BY run_id, tm ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
), outcomes AS (
    SELECT run_id, request_no, slot,
           count(reason) AS stops, max(data_lines) FILTER (reason IS NULL) AS data_lines
    FROM slots LEFT JOIN attempts USING (run_id, slot)
    GROUP BY ALL
), reached AS (
    SELECT * FROM outcomes
    QUALIFY count(*) FILTER (data_lines IS NULL) OVER (
        PARTITION BY run_id ORDER BY request_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT run_id, feed,
       (SELECT count(*) FROM slots WHERE slots.run_id = run_bounds.run_id) AS planned,
       count(data_lines) AS done,
       coalesce(sum(stops), 0)::bigint AS stops,
       coalesce(sum(data_lines), 0)::bigint AS data_lines,
       min(slot) FILTER (data_lines IS NULL) AS next_slot
FROM run_bounds LEFT JOIN reached USING (run_id)
GROUP BY run_id, feed
