WITH {{loaded_tables}}, land_mart AS (
    SELECT * FROM loaded_surface LEFT JOIN loaded_stations ON stn = stn_id
), rejects AS (
    SELECT file_name FROM checked WHERE NOT loadable
)
SELECT 'station_surface_kor' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM rejects WHERE file_name = 'stn_SFC_info.csv') AS rejected, NULL::double AS mean_temp
FROM loaded_stations
UNION ALL
SELECT 'surface_kor', count(*), (SELECT count(*) FROM rejects WHERE file_name = 'merged_SFC.csv'), avg(ta_avg)
FROM loaded_surface
UNION ALL
SELECT 'marine_kor', count(*), (SELECT count(*) FROM rejects WHERE file_name = 'merged_marine.csv'), avg(ta_c)
FROM loaded_marine
UNION ALL
SELECT 'surface_kor_daily_analytics', count(*), NULL, avg(ta_avg) FROM land_mart
UNION ALL
SELECT 'marine_kor_daily_analytics', count(*), NULL, avg(ta_c) FROM loaded_marine
UNION ALL
SELECT 'surface_kor_annualy_temperature', count(*), NULL, NULL
FROM (SELECT DISTINCT year(tm) FROM land_mart WHERE ta_max >= -20 AND ta_avg >= -20 AND ta_min >= -20)
