SELECT filename, count(*) AS attempts,
       count(*) FILTER (status = 'REJECTED') AS rejected_attempts,
       count(*) FILTER (status = 'DUPLICATE') AS duplicate_attempts,
       coalesce(sum(row_count) FILTER (status <> 'VALID'), 0)::BIGINT AS quarantined_rows,
       min(processed_at) FILTER (status = 'VALID') AS accepted_at,
       max(processed_at) AS last_attempt_at
FROM log_attempts
GROUP BY filename
