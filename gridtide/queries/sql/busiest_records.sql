SELECT source_file, ts, grid_id, country_code, total_activity
FROM kept_records
QUALIFY total_activity = max(total_activity) OVER (PARTITION BY source_file)
