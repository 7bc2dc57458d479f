WITH latest AS (
    SELECT j.*, ingest_state, validate_state, process_state, load_state, as_of,
           CASE WHEN regexp_full_match(as_of, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?')
                THEN try_strptime(as_of[:19], '%Y-%m-%dT%H:%M:%S') END AS published_until
    FROM judged_runs j JOIN job_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY j.area ORDER BY j.run_ts DESC, run_id DESC) = 1
)
SELECT area, coalesce(healthy, false) AS healthy, coalesce(reasons, ['no_record']) AS reasons, run_id, run_ts,
       ingest_state, validate_state, process_state, load_state, rows_in, rows_rejected, nulls_handled, rows_published,
       as_of, round(epoch_us((SELECT max(run_ts) FROM job_runs) - published_until) / 36e6) / 100 AS freshness_hours
FROM (SELECT area FROM job_runs UNION SELECT area FROM grid_cells) LEFT JOIN latest USING (area)
