SELECT count(*) AS activity_grids, count(shape) AS matched_grids, count(*) - count(shape) AS unmatched_grids,
       round(1e4 * count(shape) / nullif(count(*), 0)) / 100 AS coverage_pct
FROM (SELECT DISTINCT grid_id FROM kept_records) LEFT JOIN shapes USING (grid_id)
