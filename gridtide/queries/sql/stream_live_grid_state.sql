SELECT grid_id, last_event_ts, ts AS current_hour, current_activity, event_count AS current_events
FROM live_hours
QUALIFY ts = max(ts) OVER (PARTITION BY grid_id)
