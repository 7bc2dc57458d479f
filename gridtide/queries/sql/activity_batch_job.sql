SELECT h.*, ts::DATE AS activity_date, hour(ts)::INT AS hour_of_day, shape IS NOT NULL AS has_geometry
FROM arrived_hours h LEFT JOIN shapes USING (grid_id)
