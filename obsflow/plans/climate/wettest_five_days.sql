WITH {{station_days}}, stretches AS (
    SELECT stn, year(tm)::int AS year, tm - 4 AS first_day, tm AS last_day,
           round(sum(rn_d99) OVER five_days, 6) AS rainfall
    FROM station_days
    WHERE rn_d99 >= 0
    WINDOW five_days AS (PARTITION BY stn ORDER BY tm RANGE INTERVAL 4 DAYS PRECEDING)
    QUALIFY count(*) OVER five_days = 5
)
SELECT * FROM stretches
QUALIFY row_number() OVER (PARTITION BY stn, year ORDER BY rainfall DESC, first_day) = 1
