WITH {{sea_readings}}, fixes AS (
    SELECT *,
           row_number() OVER (PARTITION BY stn_id ORDER BY tm_kst)
           - row_number() OVER (PARTITION BY stn_id, stn_ko, lon_deg, lat_deg ORDER BY tm_kst) AS run
    FROM sea_readings
    WHERE stn_ko IS NOT NULL AND abs(lat_deg) <= 90 AND abs(lon_deg) <= 180
)
SELECT stn_id, row_number() OVER periods AS version, stn_ko, lon_deg, lat_deg,
       min(tm_kst) AS valid_from, lead(min(tm_kst)) OVER periods AS valid_to, count(*) AS readings
FROM fixes
GROUP BY stn_id, stn_ko, lon_deg, lat_deg, run
WINDOW periods AS (PARTITION BY stn_id ORDER BY min(tm_kst))
