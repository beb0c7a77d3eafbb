WITH {{planned_slots}}
SELECT run_id, feed, start_text, end_text,
       CASE WHEN bounds[1] IS NULL THEN 'unreadable_start'
            WHEN bounds[2] IS NULL THEN 'unreadable_end'
            ELSE 'reversed' END AS problem
FROM run_bounds ANTI JOIN slots USING (run_id)
