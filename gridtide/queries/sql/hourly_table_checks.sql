SELECT invariant, failing_rows, failing_rows = 0 AS passed
FROM (
    SELECT count(*) FILTER (grid_id IS NULL OR ts IS NULL) AS keys_present,
           count(*) - count(DISTINCT (grid_id, ts)) AS keys_unique,
           count(*) FILTER (ts <> date_trunc('hour', ts)) AS times_on_the_hour,
           count(*) FILTER (grid_id NOT BETWEEN (SELECT min(cell_id) FROM grid_cells)
                                            AND (SELECT max(cell_id) FROM grid_cells)) AS ids_in_map_range,
           count(*) FILTER (NOT isfinite(greatest(sms_in, sms_out, call_in, call_out, internet_activity))
                            OR least(sms_in, sms_out, call_in, call_out, internet_activity) < 0
                            OR sms_in + sms_out + call_in + call_out + internet_activity IS NULL) AS measures_valid
    FROM hourly_backfill
) UNPIVOT (failing_rows FOR invariant
           IN (keys_present, keys_unique, times_on_the_hour, ids_in_map_range, measures_valid))
