SELECT r.*, anomaly_score, direction AS anomaly_direction
FROM risk_scores r LEFT JOIN anomaly_scores USING (grid_id, ts)
