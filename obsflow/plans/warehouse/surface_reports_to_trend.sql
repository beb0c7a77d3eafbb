WITH {{backfilled_rows}}, observations AS MATERIALIZED (
    SELECT {{surface_as_typed}}
    FROM (SELECT {{surface_by_name}} AS texts, {{surface_types}} AS types FROM backfilled WHERE feed = 'surface')
    WHERE {{first_bad_field}} IS NULL
)
{{trend_of_observations}}
