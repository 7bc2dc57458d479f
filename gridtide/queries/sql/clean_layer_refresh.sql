SELECT *, max(file_day) OVER (PARTITION BY activity_date) AS last_refresh_day
FROM (
    SELECT activity_date, source_file,
           try_strptime(regexp_extract(source_file, '(\d{4}-\d\d-\d\d)\.csv$', 1), '%Y-%m-%d')::DATE AS file_day,
           count(*) AS record_count, count(DISTINCT grid_id) AS grids, sum(total_activity) AS total_activity
    FROM kept_records
    GROUP BY ALL
)
