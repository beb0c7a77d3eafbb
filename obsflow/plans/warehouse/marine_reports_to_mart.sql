WITH {{backfilled_rows}}, readings AS (
    SELECT {{marine_as_typed}}
    FROM (SELECT {{marine_days_by_name}} AS texts, {{marine_types}} AS types FROM backfilled WHERE feed = 'marine')
    WHERE {{first_bad_field}} IS NULL
)
SELECT {{marine_mart_columns}} FROM readings
