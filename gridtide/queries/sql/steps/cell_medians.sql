SELECT a.grid_id, a.ts, median(b.total_activity) AS cell_median, count(*) AS cell_rows
FROM history a JOIN history b ON a.grid_id = b.grid_id AND a.ts <> b.ts
GROUP BY a.grid_id, a.ts
