SELECT dense_rank() OVER (ORDER BY ts)::INT AS time_key, * EXCLUDE (ts) FROM history
