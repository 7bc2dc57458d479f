SELECT hour(ts)::INT AS hour_of_day, sum(total_activity) AS total_activity FROM history GROUP BY ALL
