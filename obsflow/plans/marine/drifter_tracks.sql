WITH {{sea_readings}}, fixes AS (
    SELECT stn_id, stn_ko, tm_kst, lat_deg AS lat, lon_deg AS lon,
           row_number() OVER (PARTITION BY stn_id, stn_ko ORDER BY tm_kst) AS fix
    FROM sea_readings
    WHERE stn_ko IS NOT NULL AND abs(lat_deg) <= 90 AND abs(lon_deg) <= 180
), buoys AS (
    SELECT stn_id, stn_ko, count(*) AS fixes, min(tm_kst) AS first_at, max(tm_kst) AS last_at,
           arg_min({lat: lat, lon: lon}, fix) AS a, arg_max({lat: lat, lon: lon}, fix) AS b
    FROM fixes
    GROUP BY stn_id, stn_ko
    HAVING count(DISTINCT (lat, lon)) >= 3
), legs AS (
    SELECT a.stn_id, a.stn_ko, {{great_circle_km}} AS km, epoch(b.tm_kst - a.tm_kst) / 3600 AS hours
    FROM fixes a JOIN fixes b ON b.stn_id = a.stn_id AND b.stn_ko = a.stn_ko AND b.fix = a.fix + 1
)
SELECT stn_id, stn_ko, fixes, first_at, last_at,
       sum(km) AS path_km, {{great_circle_km}} AS net_km, max(km / hours) AS top_kmh
FROM buoys JOIN legs USING (stn_id, stn_ko)
GROUP BY ALL
