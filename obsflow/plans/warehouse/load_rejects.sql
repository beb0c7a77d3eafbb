WITH {{loaded_tables}}
SELECT batch_id, file_name, line_no,
       CASE types[field_no] WHEN 'date' THEN 'date' WHEN 'bigint' THEN 'integer' WHEN 'double' THEN 'number'
                            ELSE 'shape' END AS reason,
       field_no, line_text
FROM checked
WHERE NOT loadable
