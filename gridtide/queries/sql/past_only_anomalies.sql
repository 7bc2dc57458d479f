WITH baselines AS (
    SELECT a.grid_id, a.ts, a.total_activity AS current_activity,
           coalesce(median(b.total_activity) FILTER (hour(a.ts) = hour(b.ts)), median(b.total_activity))
               AS baseline_activity,
           coalesce(nullif(count(*) FILTER (hour(a.ts) = hour(b.ts)), 0), count(*)) AS baseline_confidence
    FROM history a JOIN history b ON a.grid_id = b.grid_id AND b.ts < a.ts
    GROUP BY a.grid_id, a.ts, a.total_activity
)
SELECT *, if(baseline_activity = 0, 0, abs(current_activity - baseline_activity) / baseline_activity) AS anomaly_score,
       CASE WHEN current_activity > baseline_activity THEN 'HIGH'
            WHEN current_activity < 0.5 * baseline_activity THEN 'LOW' ELSE 'NORMAL' END AS direction
FROM baselines
