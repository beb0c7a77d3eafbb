WITH {{sea_readings}}, per_station AS (
    SELECT date_trunc('month', tm_kst)::date AS month,
           floor(lat_deg * 2) / 2 AS cell_lat, floor(lon_deg * 2) / 2 AS cell_lon,
           stn_id, count(*) AS readings, avg(tw_c) AS station_mean
    FROM sea_readings
    WHERE tw_c BETWEEN -5 AND 40 AND abs(lat_deg) <= 90 AND abs(lon_deg) <= 180
    GROUP BY ALL
)
SELECT month, cell_lat, cell_lon,
       count(*) AS stations, sum(readings)::bigint AS readings, avg(station_mean) AS sea_temp
FROM per_station
GROUP BY ALL
