WITH routed AS (
    SELECT *, status = 'VALID' AND file_name NOT IN (SELECT source_file FROM raw_activity) AS accepted
    FROM gated_deliveries
), new_lines AS (
    SELECT * FROM landed_lines JOIN routed USING (file_name, arrived_at) WHERE accepted AND NOT is_header
), zone AS (
    SELECT grid_id, ts, total_activity FROM kept_records
    UNION ALL
    SELECT cellid, ts, coalesce(list_sum(numbers), 0) FROM new_lines WHERE cellid IS NOT NULL
), measured AS (
    SELECT (SELECT count(*) FROM routed WHERE accepted) AS files_valid,
           (SELECT coalesce(sum(row_count), 0)::BIGINT FROM routed) AS rows_in,
           (SELECT coalesce(sum(row_count), 0)::BIGINT FROM routed WHERE NOT accepted) AS rows_rejected,
           (SELECT coalesce(sum(5 - list_count(numbers)), 0)::BIGINT FROM new_lines) AS nulls_handled,
           count(DISTINCT (grid_id, ts)) AS rows_published,
           coalesce(sum(total_activity), 0) AS total_activity,
           max(ts) AS as_of
    FROM zone
)
SELECT *, files_valid > 0 AND rows_published > 0 AS healthy,
       [reason FOR reason IN [if(rows_published = 0, 'the load task did not succeed', NULL),
                              if(files_valid = 0, 'no valid file was delivered', NULL),
                              if(rows_published = 0, 'the warehouse could not be measured', NULL)]
        IF reason IS NOT NULL] AS reasons
FROM measured
