WITH {{sea_readings}}, winds AS (
    SELECT stn_id,
           if(ws_m_s < 0.5, -1, len([s FOR s IN range(16) IF wd_deg >= 11.25 + 22.5 * s]) % 16)::int AS sector,
           CASE WHEN ws_m_s < 0.5 THEN 'calm' WHEN ws_m_s < 5 THEN 'light'
                WHEN ws_m_s < 10 THEN 'moderate' ELSE 'strong' END AS strength
    FROM sea_readings
    WHERE wd_deg BETWEEN 0 AND 360 AND ws_m_s BETWEEN 0 AND 100
)
SELECT *, count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY stn_id) AS share
FROM winds
GROUP BY stn_id, sector, strength
