SELECT risk_level, count(grid_id) AS grid_hours, count(DISTINCT grid_id) AS grids
FROM (VALUES ('HIGH'), ('ATTENTION'), ('NORMAL')) levels(risk_level) LEFT JOIN risk_scores USING (risk_level)
GROUP BY risk_level
