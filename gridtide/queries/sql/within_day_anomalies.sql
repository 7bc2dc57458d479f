WITH buckets AS (
    SELECT a.grid_id, a.ts, median(b.total_activity) AS bucket_median, count(*) AS bucket_rows
    FROM history a JOIN history b ON a.grid_id = b.grid_id AND a.ts::DATE = b.ts::DATE AND hour(a.ts) <> hour(b.ts)
    GROUP BY a.grid_id, a.ts
)
SELECT grid_id, ts, total_activity AS current_activity,
       coalesce(bucket_median, cell_median) AS baseline_activity,
       coalesce(bucket_rows, cell_rows) AS baseline_confidence,
       if(baseline_activity = 0, 0, abs(total_activity - baseline_activity) / baseline_activity) AS anomaly_score,
       CASE WHEN total_activity > baseline_activity THEN 'HIGH'
            WHEN total_activity < 0.5 * baseline_activity THEN 'LOW' ELSE 'NORMAL' END AS direction
FROM history JOIN cell_medians USING (grid_id, ts) LEFT JOIN buckets USING (grid_id, ts)
