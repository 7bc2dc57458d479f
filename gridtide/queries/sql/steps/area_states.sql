WITH judged AS (
    SELECT *, coalesce(process_state = 'success' AND load_state = 'success'
                       AND ingest_state IN ('success', 'skipped') AND validate_state IN ('success', 'skipped')
                       AND rows_published > 0 AND (files_valid > 0 OR ingest_state = 'skipped'), false) AS healthy,
           CASE WHEN regexp_full_match(as_of, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?') AND as_of >= '0001'
                THEN try_strptime(as_of[:19], '%Y-%m-%dT%H:%M:%S') END AS published_to
    FROM runs_with_files
), last_runs AS (
    SELECT *, max(run_ts) FILTER (healthy) OVER (PARTITION BY area) AS last_healthy_run,
           round(date_diff('microsecond', published_to, max(run_ts) OVER ()) / 36e6) / 100 AS staleness_hours
    FROM judged
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY run_ts DESC, run_id DESC) = 1
)
SELECT area,
       CASE WHEN healthy IS NOT TRUE THEN 'FAILED'
            WHEN rows_rejected > 0 OR staleness_hours IS NULL OR staleness_hours > 24 THEN 'DEGRADED'
            ELSE 'HEALTHY' END AS state,
       run_id, rows_rejected, nulls_handled, staleness_hours, last_healthy_run
FROM (SELECT area FROM job_runs UNION SELECT area FROM grid_cells) LEFT JOIN last_runs USING (area)
