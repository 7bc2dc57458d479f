WITH asked AS (
    SELECT * REPLACE (coalesce(as_of, (SELECT max(ts) FROM history)) AS as_of),
           CASE WHEN grid_id IN (SELECT grid_id FROM shapes) THEN grid_id END AS known_id
    FROM grid_lookups
), matches AS (
    SELECT lookup_id, ts, total_sms, total_calls, internet_activity, total_activity
    FROM asked JOIN history h ON h.grid_id = known_id
    WHERE ts BETWEEN as_of - INTERVAL 23 HOURS AND as_of
      AND coalesce(ts::DATE = on_date, true) AND coalesce(hour(ts) = at_hour, true)
)
SELECT lookup_id, grid_id, as_of,
       CASE WHEN known_id IS NULL THEN 'unknown_grid' WHEN ts IS NULL THEN 'empty' ELSE 'ok' END AS status,
       count(ts) OVER (PARTITION BY lookup_id)::INT AS interval_count,
       ts, total_sms AS sms_activity, total_calls AS call_activity, internet_activity, total_activity
FROM asked LEFT JOIN matches USING (lookup_id)
