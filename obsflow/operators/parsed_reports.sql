report_lines AS (
    SELECT *, regexp_split_to_array(regexp_replace(coalesce(body, ''), '\r?\n$', ''), '\r?\n') AS lines
    FROM api_responses
    WHERE feed IN ('surface', 'marine', 'stations')
), report_comments AS (
    SELECT *,
           [ltrim(line, '# ') FOR line IN lines
            IF starts_with(line, '#') OR feed = 'stations' AND contains(line, '#')] AS comments,
           [regexp_extract_all(line, '[^ \t]+') FOR line IN comments] AS words,
           len(comments) AS n
    FROM report_lines
), report_fields AS (
    SELECT *,
           CASE WHEN feed = 'surface' THEN [words[i][2] FOR i IN range(5, n - 5)]
                WHEN n < 3 THEN []
                ELSE [if(feed = 'stations' AND contains(pair[2], '-'), pair[1], pair[1] || '_' || pair[2])
                      FOR pair IN list_zip(words[-3], words[-2], true)]
           END AS names,
           CASE feed
               WHEN 'surface' THEN [string_split(lines[i], ',') FOR i IN range(greatest(n, 1), len(lines))]
               WHEN 'marine' THEN [regexp_extract_all(replace(line, ',', ''), '[^ \t]+')[2:-2] FOR line IN lines
                                   IF NOT starts_with(line, '#') AND regexp_matches(line, '[^ \t]')]
               ELSE [regexp_extract_all(line, '[^ \t]+') FOR line IN lines
                     IF NOT contains(line, '#') AND regexp_matches(line, '[^ \t]')]
           END AS records
    FROM report_comments
), reports AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status >= 400 THEN 'http_error'
                WHEN list_count(names) < len(names) OR NOT list_contains(
                    names, CASE feed WHEN 'surface' THEN 'TM' WHEN 'marine' THEN 'TM_KST' ELSE 'STN_ID' END)
                    THEN 'no_header'
                WHEN list_unique(names) < len(names) THEN 'repeated_name'
                WHEN list_min([len(record) FOR record IN records]) < len(names) THEN 'short_line'
           END AS reason
    FROM report_fields
), report_rows AS (
    SELECT response_id, feed, network, tm AS slot, names,
           unnest(records) AS record, generate_subscripts(records, 1)::int AS row_no
    FROM reports
    WHERE reason IS NULL
)
