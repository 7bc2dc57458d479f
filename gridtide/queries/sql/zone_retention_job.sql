SELECT if(status = 'VALID', 'raw', 'rejected') AS zone, filename AS name, run_id, processed_at AS stored_at,
       if(status <> 'VALID' AND processed_at < (SELECT max(processed_at) FROM ingestion_log) - INTERVAL 30 DAYS,
          'archive', 'keep') AS action
FROM log_attempts
UNION ALL
SELECT 'logs', area, run_id, run_ts, 'keep' FROM job_runs
UNION ALL
SELECT 'analytics', area, run_id, run_ts,
       if(process_state = 'success'
          AND row_number() OVER (PARTITION BY area, process_state ORDER BY run_ts DESC, run_id DESC) = 1,
          'keep', 'delete')
FROM job_runs
WHERE process_state IN ('success', 'failed')
UNION ALL
SELECT DISTINCT 'landing', file_name, NULL, arrived_at, if(status IS NULL, 'keep', 'delete')
FROM landing_lines LEFT JOIN gated_deliveries USING (file_name, arrived_at)
