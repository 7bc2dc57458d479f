SELECT row_number() OVER (ORDER BY count(*) DESC, grid_id)::INT AS rank, grid_id, count(*) AS alert_count
FROM raised_alerts
GROUP BY grid_id
QUALIFY rank <= 10
