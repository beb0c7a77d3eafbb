WITH {{station_days}}, {{land_positions}}, changes AS (
    SELECT d.stn, d.tm, round(d.ta_avg - before.ta_avg, 9) AS change
    FROM station_days d JOIN station_days before ON before.stn = d.stn AND before.tm = d.tm - 1
    WHERE abs(d.ta_avg) <= 60 AND abs(before.ta_avg) <= 60
), pairs AS (
    SELECT a.stn AS stn_a, b.stn AS stn_b, {{great_circle_km}} AS distance_km
    FROM land_positions a, land_positions b
    WHERE a.stn < b.stn AND distance_km <= 25
)
SELECT pairs.*, count(*) AS days,
       if(count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1, corr(a.change, b.change), NULL)
           AS correlation
FROM pairs JOIN changes a ON a.stn = stn_a JOIN changes b ON b.stn = stn_b AND b.tm = a.tm
GROUP BY stn_a, stn_b, distance_km
HAVING count(*) >= 30
