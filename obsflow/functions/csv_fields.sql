list_transform(
    regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
    lambda field: if(
        starts_with(field, '"'),
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
        field))
