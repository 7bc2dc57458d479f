WITH dated AS (
    SELECT grid_id, ts, ts::DATE AS day, total_activity AS current_activity,
           lag(total_activity) OVER (PARTITION BY grid_id, ts::DATE ORDER BY ts) AS previous
    FROM history
), floors AS (
    SELECT day, grid_id, sum(current_activity) AS grid_total,
           quantile_cont(grid_total, 0.25) OVER (PARTITION BY day) AS floor_value
    FROM dated
    GROUP BY day, grid_id
), watched AS (
    SELECT a.*, floor_value, median(b.current_activity) AS baseline_activity
    FROM dated a JOIN floors USING (day, grid_id) JOIN dated b USING (day, grid_id)
    WHERE grid_total >= floor_value AND a.ts <> b.ts
    GROUP BY ALL
), slots AS (
    SELECT grid_id, ts,
           unnest([if(current_activity > 2 * baseline_activity, 'HIGH_ACTIVITY', NULL),
                   if(current_activity < 0.5 * baseline_activity, 'ACTIVITY_DROP', NULL),
                   if(current_activity > 1.5 * previous, 'ACTIVITY_SPIKE', NULL)]) AS alert_type,
           current_activity, baseline_activity, floor_value
    FROM watched
)
SELECT * FROM slots WHERE alert_type IS NOT NULL
