WITH RECURSIVE nodes AS (
    SELECT row_number() OVER (ORDER BY ts, grid_id) AS node, * FROM anomaly_scores WHERE anomaly_score > 3
), links AS (
    SELECT a.node, b.node AS other
    FROM nodes a JOIN neighbour_pairs p USING (grid_id) JOIN nodes b ON b.grid_id = p.neighbour AND b.ts = a.ts
    UNION ALL
    SELECT a.node, b.node
    FROM nodes a JOIN nodes b ON a.grid_id = b.grid_id AND b.ts IN (a.ts - INTERVAL 1 HOUR, a.ts + INTERVAL 1 HOUR)
), reached AS (
    SELECT node, node AS origin FROM nodes
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
)
SELECT min(ts) AS start_ts, arg_min(grid_id, node) AS first_grid_id, max(ts) AS end_ts,
       count(DISTINCT grid_id) AS grids, count(*) AS grid_hours, max(anomaly_score) AS peak_score
FROM nodes JOIN (SELECT node, min(origin) AS incident FROM reached GROUP BY node) USING (node)
GROUP BY incident
