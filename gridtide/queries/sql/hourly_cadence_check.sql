WITH stepped AS (
    SELECT source_file, ts,
           date_diff('second', lag(ts) OVER (PARTITION BY source_file, ts::DATE ORDER BY ts), ts) AS step
    FROM timed_records
    WHERE ts IS NOT NULL
), days AS (
    SELECT source_file, ts::DATE AS activity_date, list(DISTINCT hour(ts)) AS present,
           count(*) FILTER (ts <> date_trunc('hour', ts)) AS off_hour_rows, nullif(max(step), 0) AS max_step_seconds
    FROM stepped
    GROUP BY ALL
)
SELECT source_file, activity_date, len(present)::INT AS distinct_hours,
       [h::INT FOR h IN range(24) IF NOT list_contains(present, h)] AS missing_hours,
       off_hour_rows, max_step_seconds, len(present) = 24 AND off_hour_rows = 0 AS complete
FROM days
