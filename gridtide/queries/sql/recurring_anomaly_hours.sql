SELECT grid_id, hour(ts)::INT AS hour_of_day,
       (count(DISTINCT ts::DATE) FILTER (anomaly_score > 3))::INT AS anomalous_days,
       count(DISTINCT ts::DATE)::INT AS observed_days,
       min(ts::DATE) FILTER (anomaly_score > 3) AS first_date,
       max(ts::DATE) FILTER (anomaly_score > 3) AS last_date,
       max(anomaly_score) AS peak_score
FROM anomaly_scores
GROUP BY grid_id, hour_of_day
HAVING anomalous_days >= 2
