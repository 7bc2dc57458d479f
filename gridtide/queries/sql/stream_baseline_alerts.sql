SELECT grid_id, ts,
       CASE WHEN current_activity > 2 * baseline_activity THEN 'HIGH_ACTIVITY'
            WHEN current_activity < 0.5 * baseline_activity THEN 'ACTIVITY_DROP' END AS alert_type,
       current_activity, baseline_activity
FROM live_hours
JOIN (SELECT grid_id, median(total_activity) AS baseline_activity FROM history GROUP BY grid_id) USING (grid_id)
WHERE alert_type IS NOT NULL
