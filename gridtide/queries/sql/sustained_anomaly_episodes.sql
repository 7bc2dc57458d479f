WITH RECURSIVE anomalous AS (
    SELECT * FROM anomaly_scores WHERE anomaly_score > 3
), chains AS (
    SELECT grid_id, ts AS start_ts, ts FROM anomalous a
    WHERE NOT EXISTS (SELECT 1 FROM anomalous b WHERE b.grid_id = a.grid_id AND b.ts = a.ts - INTERVAL 1 HOUR)
    UNION ALL
    SELECT c.grid_id, c.start_ts, a.ts
    FROM chains c JOIN anomalous a ON a.grid_id = c.grid_id AND a.ts = c.ts + INTERVAL 1 HOUR
)
SELECT grid_id, start_ts, max(ts) AS end_ts, count(*)::INT AS hours, max(anomaly_score) AS peak_score,
       sum(current_activity - baseline_activity) AS excess_activity
FROM chains JOIN anomalous USING (grid_id, ts)
GROUP BY grid_id, start_ts
HAVING count(*) >= 2
