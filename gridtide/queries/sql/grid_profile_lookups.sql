WITH served AS (
    SELECT *, round(epoch_us(max(feature_timestamp) OVER () - feature_timestamp) / 36e6) / 100 AS freshness_hours,
           [name FOR name, place IN ['avg_activity', 'activity_growth', 'active_hours', 'peak_ratio', 'variability',
                                     'internet_share']
            IF coalesce(isnan([avg_activity, activity_growth, active_hours, peak_ratio, variability,
                               internet_share][place]), true)] AS missing
    FROM stored_features
)
SELECT lookup_id, l.grid_id,
       CASE WHEN s.grid_id IS NULL THEN 'unknown_grid' WHEN f.grid_id IS NULL THEN 'no_features'
            WHEN len(missing) > 0 THEN 'missing_features' ELSE 'ok' END AS status,
       centroid_latitude, centroid_longitude, area || '-grid.geojson#' || s.grid_id AS geometry_reference,
       f.* EXCLUDE (grid_id)
FROM grid_lookups l LEFT JOIN shapes s ON s.grid_id = l.grid_id LEFT JOIN served f ON f.grid_id = s.grid_id
