SELECT grid_id, ts, sum(amount) AS current_activity, count(*) AS event_count, max(event_ts) AS last_event_ts
FROM usable_events
WHERE on_time
GROUP BY grid_id, ts
