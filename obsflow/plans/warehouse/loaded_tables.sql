staged AS (
    SELECT *, {{csv_fields}} AS texts,
           CASE file_name WHEN 'stn_SFC_info.csv' THEN {{stations_types}}
                          WHEN 'merged_SFC.csv' THEN {{surface_types}}
                          WHEN 'merged_marine.csv' THEN {{marine_types}} END AS types
    FROM stage_lines
    WHERE line_no > 1
), checked AS MATERIALIZED (
    SELECT *,
           len(texts) <> len(types)
               OR regexp_full_match(line_text, '(("([^"]|"")*"([^,"][^,]*)?|[^,"][^,]*)?,)*"([^"]|"")*')
               AS misshapen,
           if(misshapen, NULL, {{first_bad_field}}) AS field_no,
           NOT misshapen AND field_no IS NULL AS loadable
    FROM staged
    WHERE types IS NOT NULL
), loaded_stations AS (
    SELECT {{stations_as_typed}} FROM checked WHERE loadable AND file_name = 'stn_SFC_info.csv'
), loaded_surface AS MATERIALIZED (
    SELECT {{surface_as_typed}} FROM checked WHERE loadable AND file_name = 'merged_SFC.csv'
), loaded_marine AS (
    SELECT {{marine_as_typed}} FROM checked WHERE loadable AND file_name = 'merged_marine.csv'
)
