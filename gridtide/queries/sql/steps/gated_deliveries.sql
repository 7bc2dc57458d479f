WITH deliveries AS (
    SELECT DISTINCT file_name, arrived_at FROM landing_lines
    WHERE regexp_full_match(file_name, 'sms-call-internet-[a-z]+-\d{4}-\d{2}-\d{2}\.csv')
), data AS (
    SELECT * FROM landed_lines WHERE NOT is_header
), measures AS (
    SELECT file_name, arrived_at, place, name, fields[3 + place] AS field, numbers[place] AS number
    FROM data, (VALUES (1, 'smsin'), (2, 'smsout'), (3, 'callin'), (4, 'callout'), (5, 'internet')) m(place, name)
), findings AS (
    SELECT file_name, arrived_at, 1 AS priority, 'schema' AS fault, 0 AS line
    FROM deliveries ANTI JOIN (
        SELECT * FROM landed_lines
        WHERE is_header AND line_text = 'datetime,CellID,countrycode,smsin,smsout,callin,callout,internet'
    ) USING (file_name, arrived_at)
    UNION ALL SELECT file_name, arrived_at, 2, 'no_rows', 0 FROM deliveries ANTI JOIN data USING (file_name, arrived_at)
    UNION ALL SELECT file_name, arrived_at, 3, 'ragged', 1 FROM data WHERE len(fields) > 8
    UNION ALL SELECT file_name, arrived_at, 4, 'timestamp', 1 FROM data WHERE ts IS NULL
    UNION ALL SELECT file_name, arrived_at, 5, 'cellid', 1 FROM data WHERE coalesce(fields[2], '') = ''
    UNION ALL SELECT file_name, arrived_at, 10 * place, 'non_numeric:' || name, 1
              FROM measures WHERE field <> '' AND number IS NULL
    UNION ALL SELECT file_name, arrived_at, 10 * place + 1, 'negative:' || name, 1 FROM measures WHERE number < 0
), first_faults AS (
    SELECT file_name, arrived_at, fault, sum(line)::BIGINT AS fault_rows
    FROM findings
    GROUP BY file_name, arrived_at, priority, fault
    QUALIFY row_number() OVER (PARTITION BY file_name, arrived_at ORDER BY priority) = 1
), checked AS (
    SELECT * FROM deliveries LEFT JOIN first_faults USING (file_name, arrived_at)
)
SELECT file_name, arrived_at,
       CASE WHEN fault IS NOT NULL THEN 'REJECTED'
            WHEN file_name IN (SELECT filename FROM ingestion_log WHERE status = 'VALID') THEN 'DUPLICATE'
            WHEN EXISTS (SELECT 1 FROM checked e
                         WHERE e.file_name = c.file_name AND e.arrived_at < c.arrived_at AND e.fault IS NULL)
                THEN 'DUPLICATE'
            ELSE 'VALID' END AS status,
       fault, coalesce(fault_rows, 0) AS fault_rows,
       CASE WHEN fault IN ('schema', 'ragged') THEN 0
            ELSE (SELECT count(*) FROM data d WHERE d.file_name = c.file_name AND d.arrived_at = c.arrived_at)
       END AS row_count
FROM checked c
