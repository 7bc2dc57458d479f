WITH by_cell AS (
    SELECT grid_id, centroid_latitude, centroid_longitude, sum(total_activity) AS activity
    FROM history JOIN shapes USING (grid_id)
    GROUP BY ALL
), by_hour AS (
    SELECT hour(ts)::INT AS hour_of_day, sum(total_activity) AS activity FROM history GROUP BY ALL
), entries AS (
    SELECT 'overview' AS panel, 1 AS shown, max(ts) AS ts, sum(total_activity) AS activity,
           (SELECT count(*) FROM by_cell) AS active_grids,
           (SELECT hour_of_day FROM by_hour ORDER BY activity DESC, hour_of_day LIMIT 1) AS hour_of_day,
           coalesce((SELECT grid_id FROM by_cell ORDER BY activity DESC, grid_id LIMIT 1), 0) AS grid_id
    FROM history
    UNION ALL BY NAME
    SELECT 'hotspots' AS panel, 10 AS shown, grid_id, ts, total_activity AS activity,
           centroid_latitude, centroid_longitude,
           if(activity >= 5000, 'critical', if(activity >= 3000, 'high', 'medium')) AS severity
    FROM latest_hour JOIN shapes USING (grid_id)
    UNION ALL BY NAME
    SELECT 'top_grids' AS panel, 10 AS shown, * FROM by_cell
    UNION ALL BY NAME
    SELECT 'hourly_trend' AS panel, 24 AS shown, * FROM by_hour
    UNION ALL BY NAME
    SELECT 'internet_windows' AS panel, 20 AS shown, ts, sum(internet_activity) AS activity FROM history GROUP BY ts
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY activity DESC, grid_id, hour_of_day, ts)::INT AS rank,
       grid_id, ts, hour_of_day, activity, active_grids, severity, centroid_latitude, centroid_longitude
FROM entries
QUALIFY rank <= shown
