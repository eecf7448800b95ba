-- Each CSV line with its stripped fields and whether it is skipped, rejected or accepted.
SELECT *,
       CASE WHEN fields IS NULL OR fields = [''] THEN 'blank'
            WHEN lower(fields[1]) = 'date' THEN 'header'
            WHEN len(fields) != 12 THEN 'field_count'
            WHEN fields[1] != '' AND try_cast(fields[1] AS DATE)::VARCHAR IS DISTINCT FROM fields[1] THEN 'bad_date'
            WHEN NOT list_bool_and([regexp_full_match(field, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                    FOR field IN fields[2:]]) THEN 'bad_number'
            ELSE 'accepted' END AS status
FROM (SELECT *, [trim(field, E' \t\r') FOR field IN string_split(line_text, ',')] AS fields FROM reading_lines)
