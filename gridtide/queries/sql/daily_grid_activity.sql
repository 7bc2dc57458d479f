SELECT activity_date, grid_id, sum(total_activity) AS daily_activity FROM kept_records GROUP BY ALL
