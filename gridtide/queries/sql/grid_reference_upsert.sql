WITH newest AS (
    SELECT * FROM uploaded_features
    QUALIFY row_number() OVER (PARTITION BY grid_id ORDER BY uploaded_at DESC, upload_id DESC, feature_index DESC) = 1
)
SELECT grid_id, if(grid_id IN (SELECT grid_id FROM shapes), 'updated', 'inserted') AS action,
       upload_id, centroid_longitude, centroid_latitude
FROM newest
UNION ALL
SELECT grid_id, 'kept', NULL, centroid_longitude, centroid_latitude FROM shapes ANTI JOIN newest USING (grid_id)
