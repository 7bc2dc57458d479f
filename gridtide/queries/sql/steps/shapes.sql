SELECT cell_id AS grid_id, area,
       CASE WHEN len(coordinates[1]) > 0 THEN coordinates[1] END AS shape,
       [point[1] FOR point IN shape] AS longitudes,
       [point[2] FOR point IN shape] AS latitudes,
       list_avg(longitudes) AS centroid_longitude,
       list_avg(latitudes) AS centroid_latitude
FROM grid_cells
WHERE cell_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY area, feature_id) = 1
