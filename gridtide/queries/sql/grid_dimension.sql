SELECT grid_id, centroid_latitude, centroid_longitude, area || '-grid.geojson#' || grid_id AS geometry_reference
FROM shapes
