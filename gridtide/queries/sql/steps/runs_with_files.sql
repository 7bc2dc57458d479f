SELECT r.*,
       coalesce(sum(row_count), 0)::BIGINT AS rows_in,
       coalesce(sum(row_count) FILTER (status <> 'VALID'), 0)::BIGINT AS rows_rejected,
       count(*) FILTER (status = 'VALID') AS files_valid
FROM job_runs r LEFT JOIN log_attempts a ON a.run_id = r.run_id
GROUP BY ALL
