WITH parts AS (
    SELECT record_id, axis, regexp_extract(
               upper(trim(written)), '^([+-]?)(\d+\.?\d*|\.\d+)(?:°(\d+\.?\d*)'')?(?: ?([NSEW]))?$',
               ['sign', 'degrees', 'minutes', 'letter']
           ) AS part
    FROM buoy_archive UNPIVOT (written FOR axis IN (latitude_text, longitude_text))
), coordinates AS (
    SELECT record_id, axis,
           (try_cast(part.degrees AS DOUBLE) + coalesce(try_cast(part.minutes AS DOUBLE), 0) / 60)
           * if(part.sign = '-' OR part.letter IN ('S', 'W'), -1, 1) AS degrees
    FROM parts
    WHERE if(part.letter = '', part.minutes = '',
             part.sign = '' AND contains(if(axis = 'latitude_text', 'NS', 'EW'), part.letter))
      AND (part.minutes = '' OR (try_cast(part.minutes AS DOUBLE) < 60 AND NOT contains(part.degrees, '.')))
), positions AS (
    SELECT record_id,
           max(degrees) FILTER (axis = 'latitude_text' AND degrees BETWEEN -90 AND 90) AS latitude,
           max(if(degrees >= 180, degrees - 360, degrees))
               FILTER (axis = 'longitude_text' AND degrees BETWEEN -180 AND 360) AS longitude
    FROM coordinates
    GROUP BY record_id
), instants AS (
    SELECT record_id, buoy_id, upper(trim(time_text)) AS written,
           CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                    THEN try_strptime(replace(written, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
                WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d')
                    THEN try_strptime(written || '+00:00', '%Y-%m-%d %H:%M%z')
                WHEN regexp_full_match(written, '\d{12}')
                    THEN try_strptime(written || '+00:00', '%Y%m%d%H%M%z') END AS observed_at
    FROM buoy_archive
)
SELECT record_id, buoy_id, observed_at, latitude, longitude,
       observed_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS is_valid
FROM instants LEFT JOIN positions USING (record_id)
