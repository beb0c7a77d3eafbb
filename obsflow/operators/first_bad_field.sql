list_position(
    list_transform(texts, lambda cell, place: coalesce(cell, '') = '' OR CASE types[place]
        WHEN 'date' THEN regexp_full_match(cell, '\d{8}') AND cell >= '0001'
            AND try_strptime(cell, '%Y%m%d') IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS bigint) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(cell AS double)), false)
        ELSE true END),
    false)
