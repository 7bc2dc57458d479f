SELECT row_number() OVER (ORDER BY attention_score DESC, grid_id, ts)::INT AS rank, *
FROM (
    SELECT grid_id, ts, risk_score, risk_level, coalesce(a.anomaly_score, 0) AS anomaly_score,
           0.6 * risk_score + 0.4 * coalesce(a.anomaly_score, 0) AS attention_score
    FROM risk_scores LEFT JOIN anomaly_scores a USING (grid_id, ts)
    WHERE risk_level <> 'NORMAL'
)
QUALIFY rank <= 20
