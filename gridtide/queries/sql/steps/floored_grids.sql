SELECT grid_id, sum(total_activity) AS grid_total,
       quantile_cont(grid_total, 0.25) OVER () AS floor_value, grid_total >= floor_value AS kept
FROM history
GROUP BY grid_id
