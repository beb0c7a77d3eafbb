WITH {{sea_readings}}
SELECT tm_kst::date AS obs_date, * EXCLUDE (fetched_at),
       date_sub('minute', tm_kst, obs_date + TIME '14:00')::int AS minutes_early
FROM sea_readings
WHERE tm_kst::time > TIME '13:00' AND tm_kst::time <= TIME '14:00'
QUALIFY row_number() OVER (PARTITION BY stn_id, obs_date ORDER BY tm_kst DESC) = 1
