WITH {{station_days}}, highs AS (
    SELECT stn, tm, ta_max FROM station_days WHERE abs(ta_max) <= 60
), records AS (
    SELECT d.*, max(old.ta_max) AS old_record
    FROM highs d JOIN highs old ON old.stn = d.stn AND month(old.tm) = month(d.tm) AND old.tm < d.tm
    GROUP BY d.stn, d.tm, d.ta_max
    HAVING count(*) >= 31 AND d.ta_max > old_record
)
SELECT r.*, min(old.tm) AS old_record_day
FROM records r JOIN highs old ON old.stn = r.stn AND month(old.tm) = month(r.tm) AND old.ta_max = old_record
GROUP BY ALL
