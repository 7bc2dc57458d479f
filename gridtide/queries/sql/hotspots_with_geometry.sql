SELECT row_number() OVER (ORDER BY total_activity DESC, grid_id)::INT AS rank,
       grid_id, total_activity, longitudes, latitudes
FROM (SELECT grid_id, sum(total_activity) AS total_activity FROM kept_records GROUP BY grid_id)
LEFT JOIN shapes USING (grid_id)
QUALIFY rank <= 10
