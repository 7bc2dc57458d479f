SELECT * FROM arrived_hours WHERE coalesce(ts > (SELECT max(ts) FROM history), true)
