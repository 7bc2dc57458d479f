WITH watched AS (SELECT count(*) AS grid_hours FROM history JOIN floored_grids USING (grid_id) WHERE kept)
SELECT t.alert_type, count(grid_id) AS alert_count, count(DISTINCT grid_id) AS alerted_grids, grid_hours,
       count(grid_id) / nullif(grid_hours, 0) AS alert_ratio
FROM (VALUES ('HIGH_ACTIVITY'), ('ACTIVITY_DROP'), ('ACTIVITY_SPIKE'), ('ALL')) t(alert_type)
JOIN watched ON true
LEFT JOIN raised_alerts a ON t.alert_type IN (a.alert_type, 'ALL')
GROUP BY t.alert_type, grid_hours
