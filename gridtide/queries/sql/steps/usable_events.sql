SELECT DISTINCT *, cell_id AS grid_id, date_trunc('hour', event_ts) AS ts,
       received_at BETWEEN event_ts AND event_ts + INTERVAL 2 HOURS AS on_time
FROM live_events
WHERE cell_id IS NOT NULL AND event_ts IS NOT NULL AND amount >= 0 AND NOT isnan(amount)
  AND kind IN ('sms_in', 'sms_out', 'call_in', 'call_out', 'internet')
