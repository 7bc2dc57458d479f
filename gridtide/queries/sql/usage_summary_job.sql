WITH files AS (
    SELECT source_file, count(*) FILTER (NOT keyed) AS dropped_rows,
           count(*) FILTER (keyed AND negative) AS negative_rows,
           count(*) FILTER (keyed) AS records, count(DISTINCT cellid) FILTER (keyed) AS grids
    FROM timed_records
    GROUP BY source_file
), cell_hours AS (
    SELECT source_file, sum(sms_in + sms_out + call_in + call_out + internet_activity) AS total
    FROM keyed_records
    WHERE source_file IN (SELECT source_file FROM files WHERE negative_rows = 0)
    GROUP BY source_file, date_trunc('hour', ts), grid_id
)
SELECT source_file, if(negative_rows = 0, 'OK', 'FAILED') AS status, dropped_rows, negative_rows,
       if(negative_rows = 0, records, NULL) AS total_records, if(negative_rows = 0, grids, NULL) AS distinct_grids,
       max(total) AS max_total_activity, avg(total) AS avg_total_activity, min(total) AS min_total_activity
FROM files LEFT JOIN cell_hours USING (source_file)
GROUP BY ALL
