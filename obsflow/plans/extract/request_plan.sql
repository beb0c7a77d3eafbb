WITH {{planned_slots}}
SELECT run_id, request_no, feed, slot,
       concat('tm=', slot, '&stn=' || nullif(stn_list, ''), if(feed = 'surface', '&disp=1&help=1', '&help=0'))
           AS query_string
FROM slots
UNION ALL
SELECT run_id, 1, feed, nullif(start_text, ''),
       concat('inf=', coalesce(network, 'SFC'), '&tm=' || nullif(start_text, ''),
              '&stn=' || nullif(stn_list, ''), '&help=0')
FROM fetch_runs
WHERE feed = 'stations'
