WITH explained AS (
    SELECT *, [reason FOR reason IN [
                  if(ingest_state IN ('success', 'skipped'), NULL, 'ingest'),
                  if(validate_state IN ('success', 'skipped'), NULL, 'validate'),
                  if(process_state IN ('success', 'skipped'), NULL, 'process'),
                  if(load_state IN ('success', 'skipped'), NULL, 'load'),
                  if(ingest_state = 'success' AND files_valid = 0, 'no_valid_files', NULL),
                  if(rows_published IS NOT NULL AND process_state = 'success' AND load_state = 'success',
                     NULL, 'no_metrics')
              ] IF reason IS NOT NULL] AS reasons
    FROM runs_with_files
)
SELECT run_id, area, run_ts, rows_in, rows_rejected, nulls_handled, rows_published,
       len(reasons) = 0 AND rows_published > 0 AS healthy, reasons
FROM explained
