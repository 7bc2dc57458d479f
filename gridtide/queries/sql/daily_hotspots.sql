SELECT row_number() OVER (ORDER BY daily_activity DESC, activity_date, grid_id)::INT AS rank, *
FROM (SELECT ts::DATE AS activity_date, grid_id, sum(total_activity) AS daily_activity FROM history GROUP BY ALL)
QUALIFY rank <= 10
