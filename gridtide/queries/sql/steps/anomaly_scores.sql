WITH buckets AS (
    SELECT a.grid_id, a.ts, median(b.total_activity) AS bucket_median, count(*) AS bucket_rows
    FROM history a JOIN history b ON a.grid_id = b.grid_id AND hour(a.ts) = hour(b.ts) AND a.ts <> b.ts
    GROUP BY a.grid_id, a.ts
)
SELECT grid_id, ts, total_activity AS current_activity,
       coalesce(bucket_median, cell_median) AS baseline_activity,
       abs(total_activity - baseline_activity) AS absolute_deviation,
       if(baseline_activity = 0, 0, (total_activity - baseline_activity) / baseline_activity) AS pct_deviation,
       CASE WHEN total_activity > baseline_activity THEN 'HIGH'
            WHEN total_activity < 0.5 * baseline_activity THEN 'LOW' ELSE 'NORMAL' END AS direction,
       abs(pct_deviation) AS anomaly_score,
       coalesce(bucket_rows, cell_rows) AS baseline_confidence
FROM history JOIN cell_medians USING (grid_id, ts) LEFT JOIN buckets USING (grid_id, ts)
