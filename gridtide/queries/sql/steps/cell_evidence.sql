WITH cells AS (
    SELECT DISTINCT grid_id, (SELECT max(ts) FROM history) AS ts FROM history
)
SELECT c.grid_id, c.ts AS as_of, h.total_activity AS current_activity, f.earlier_mean AS baseline_activity,
       f.activity_growth, f.peak_ratio, f.variability, f.internet_share, a.anomaly_score, a.direction,
       (SELECT coalesce(list(alert_type ORDER BY alert_type), []) FROM raised_alerts r
        WHERE r.grid_id = c.grid_id AND r.ts = c.ts) AS rule_alerts,
       (SELECT count(*) FROM anomaly_scores p
        WHERE p.grid_id = c.grid_id AND p.ts < c.ts AND p.anomaly_score > 3) AS prior_anomalies,
       s.centroid_latitude, s.centroid_longitude, state AS area_state
FROM cells c
LEFT JOIN history h USING (grid_id, ts)
LEFT JOIN trailing_features f USING (grid_id, ts)
LEFT JOIN anomaly_scores a USING (grid_id, ts)
LEFT JOIN shapes s USING (grid_id)
LEFT JOIN area_states USING (area)
