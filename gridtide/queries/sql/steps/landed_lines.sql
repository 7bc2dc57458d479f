WITH split AS (
    SELECT *, string_split(line_text, ',') AS fields,
           row_number() OVER (PARTITION BY file_name, arrived_at ORDER BY line_no) = 1 AS is_header
    FROM landing_lines
    WHERE line_text <> ''
)
SELECT *,
       CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND fields[1] >= '0001'
            THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S') END AS ts,
       CASE WHEN regexp_full_match(fields[2], '[+-]?\d+') THEN try_cast(fields[2] AS BIGINT) END AS cellid,
       CASE WHEN regexp_full_match(fields[3], '[+-]?\d+') THEN try_cast(fields[3] AS INT) END AS countrycode,
       [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(field AS DOUBLE) END
        FOR field IN fields[4:8]] AS numbers
FROM split
