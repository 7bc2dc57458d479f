SELECT grid_id, ts, dense_rank() OVER (ORDER BY ts)::INT AS time_key, total_activity, appended
FROM (
    SELECT *, false AS appended FROM history
    UNION ALL
    SELECT *, true FROM arrived_hours WHERE coalesce(ts > (SELECT max(ts) FROM history), true)
)
