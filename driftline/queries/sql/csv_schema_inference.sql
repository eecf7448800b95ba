WITH cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS value
    FROM $classified_lines
    WHERE status != 'header' AND len(fields) = 12
), inferred AS (
    SELECT file_name, field_no, count(*) FILTER (value != '') AS value_count,
           CASE WHEN bool_and(value = '') THEN 'string'
                WHEN bool_and(regexp_full_match(value, '|[+-]?\d{1,18}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
                WHEN bool_and(coalesce(try_cast(value AS DATE)::VARCHAR, '') = value) THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM cells
    GROUP BY file_name, field_no
)
SELECT *, value_count = 0 OR (field_no = 1 AND inferred_type = 'date')
          OR (field_no > 1 AND inferred_type IN ('bigint', 'double')) AS fits_schema
FROM inferred
