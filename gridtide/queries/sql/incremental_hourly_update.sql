WITH zone AS (
    SELECT grid_id, ts, sms_in, sms_out, call_in, call_out, internet_activity FROM kept_records
    UNION ALL
    SELECT cellid, ts, numbers[1], numbers[2], numbers[3], numbers[4], numbers[5]
    FROM landed_lines JOIN gated_deliveries USING (file_name, arrived_at)
    WHERE status = 'VALID' AND file_name NOT IN (SELECT source_file FROM raw_activity)
      AND NOT is_header AND cellid IS NOT NULL
)
SELECT grid_id, ts, sum(coalesce(COLUMNS(* EXCLUDE (grid_id, ts)), 0)), ts::DATE AS activity_date
FROM zone
GROUP BY grid_id, ts
