SELECT row_number() OVER (ORDER BY total_activity DESC, grid_id)::INT AS rank,
       grid_id, centroid_latitude, centroid_longitude, total_activity
FROM (SELECT grid_id, sum(total_activity) AS total_activity FROM history GROUP BY grid_id)
JOIN shapes USING (grid_id)
QUALIFY rank <= 10
