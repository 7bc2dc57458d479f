WITH RECURSIVE high AS (
    SELECT grid_id, total_activity FROM latest_hour
    WHERE total_activity >= (SELECT quantile_cont(total_activity, 0.75) FROM history)
), reached AS (
    SELECT grid_id, grid_id AS origin FROM high
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbour_pairs USING (grid_id)
    WHERE origin < neighbour AND neighbour IN (SELECT grid_id FROM high)
)
SELECT grid_id, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_grids,
       sum(total_activity) OVER (PARTITION BY zone_id) AS zone_activity
FROM high JOIN (SELECT grid_id, min(origin) AS zone_id FROM reached GROUP BY grid_id) USING (grid_id)
