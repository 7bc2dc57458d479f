WITH watched AS (
    SELECT grid_id, ts, total_activity AS current_activity, cell_median AS baseline_activity,
           lag(total_activity) OVER (PARTITION BY grid_id ORDER BY ts) AS previous
    FROM history JOIN floored_grids USING (grid_id) LEFT JOIN cell_medians USING (grid_id, ts)
    WHERE kept
)
SELECT grid_id, ts, 'HIGH_ACTIVITY' AS alert_type, current_activity, baseline_activity,
       'Current activity exceeds 2x baseline' AS reason
FROM watched WHERE current_activity > 2 * baseline_activity
UNION ALL
SELECT grid_id, ts, 'ACTIVITY_DROP', current_activity, baseline_activity, 'Current activity below 50% of baseline'
FROM watched WHERE current_activity < 0.5 * baseline_activity
UNION ALL
SELECT grid_id, ts, 'ACTIVITY_SPIKE', current_activity, baseline_activity,
       'Current activity increased more than 50% from previous hour'
FROM watched WHERE current_activity > 1.5 * previous
