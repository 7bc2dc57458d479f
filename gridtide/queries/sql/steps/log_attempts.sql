SELECT * FROM ingestion_log
QUALIFY row_number() OVER (PARTITION BY filename, run_id ORDER BY processed_at, status, row_count) = 1
