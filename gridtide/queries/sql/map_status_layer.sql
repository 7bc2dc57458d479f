WITH ranked AS (
    SELECT grid_id, ts, row_number() OVER (ORDER BY total_activity DESC, grid_id) <= 20 AS is_hotspot FROM latest_hour
), statuses AS (
    SELECT grid_id, if(bool_or(alert_type = 'HIGH_ACTIVITY'), 'HIGH', 'ATTENTION') AS status,
           is_hotspot, count(alert_type)::INT AS alert_count
    FROM ranked LEFT JOIN raised_alerts USING (grid_id, ts)
    GROUP BY grid_id, is_hotspot
)
SELECT statuses.*, (list_min(longitudes) + list_max(longitudes)) / 2 AS centre_longitude,
       (list_min(latitudes) + list_max(latitudes)) / 2 AS centre_latitude
FROM statuses JOIN shapes USING (grid_id)
WHERE is_hotspot OR alert_count > 0
