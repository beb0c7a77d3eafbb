WITH {{station_days}}, measured AS (
    SELECT stn, tm, measure, value
    FROM station_days UNPIVOT (value FOR measure IN ({{surface_measures}}))
    WHERE value <> -99
), rules (low_column, high_column) AS (
    VALUES ('ta_min', 'ta_avg'), ('ta_avg', 'ta_max'), ('ta_min', 'ta_max'), ('hm_min', 'hm_avg'),
           ('ws_avg', 'ws_max'), ('ws_max', 'ws_ins'), ('ps_min', 'ps_avg'), ('ps_avg', 'ps_max'),
           ('ss_day', 'ss_dur'), ('rn_60m_max', 'rn_day')
)
SELECT low.stn, low.tm, low_column, high_column, low.value AS low_value, high.value AS high_value
FROM rules
JOIN measured low ON low.measure = low_column
JOIN measured high ON high.measure = high_column AND high.stn = low.stn AND high.tm = low.tm
WHERE low.value > high.value
