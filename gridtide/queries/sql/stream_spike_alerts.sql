SELECT a.grid_id, a.ts, 'ACTIVITY_SPIKE' AS alert_type, a.current_activity, b.current_activity AS previous_activity
FROM live_hours a JOIN live_hours b ON b.grid_id = a.grid_id AND b.ts = a.ts - INTERVAL 1 HOUR
WHERE a.current_activity > 1.5 * b.current_activity
