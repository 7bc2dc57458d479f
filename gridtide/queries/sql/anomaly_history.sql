SELECT grid_id, count(anomaly_score) AS prior_intervals, count(*) FILTER (anomaly_score > 3) AS prior_anomalies,
       max(anomaly_score) AS max_prior_score, max(ts) FILTER (anomaly_score > 3) AS last_anomaly_ts
FROM (SELECT DISTINCT grid_id FROM history)
LEFT JOIN (SELECT * FROM anomaly_scores WHERE ts < (SELECT max(ts) FROM history)) USING (grid_id)
GROUP BY grid_id
