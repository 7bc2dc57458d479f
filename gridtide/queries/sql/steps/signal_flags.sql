SELECT grid_id, ts, anomaly_score, anomaly_score > 0.3 AS anomaly_flag,
       alert_type IS NOT NULL AS rule_flag, risk_score > 0.5 AS model_flag
FROM anomaly_scores
JOIN risk_scores USING (grid_id, ts)
LEFT JOIN (SELECT * FROM raised_alerts WHERE alert_type = 'HIGH_ACTIVITY') USING (grid_id, ts)
