WITH {{station_days}}, {{land_positions}}, missing AS (
    SELECT stn, tm FROM station_days WHERE ta_avg IS NULL OR abs(ta_avg) > 60
), donations AS (
    SELECT m.stn, m.tm, donor.ta_avg, {{great_circle_km}} AS km, 1 / greatest(km, 0.1) ^ 2 AS weight
    FROM missing m
    JOIN land_positions a ON a.stn = m.stn
    JOIN station_days donor ON donor.tm = m.tm AND abs(donor.ta_avg) <= 60
    JOIN land_positions b ON b.stn = donor.stn
    WHERE km <= 50
    QUALIFY row_number() OVER (PARTITION BY m.stn, m.tm ORDER BY km, donor.stn) <= 3
)
SELECT stn, tm, count(weight)::int AS donors, sum(weight * ta_avg) / sum(weight) AS estimate
FROM missing LEFT JOIN donations USING (stn, tm)
GROUP BY ALL
