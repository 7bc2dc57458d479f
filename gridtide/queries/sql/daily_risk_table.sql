SELECT grid_id, ts::DATE AS activity_date, ts AS scored_ts, risk_score, risk_level,
       max(risk_score) OVER day AS peak_risk_score
FROM risk_scores
WINDOW day AS (PARTITION BY grid_id, ts::DATE)
QUALIFY ts = max(ts) OVER day
