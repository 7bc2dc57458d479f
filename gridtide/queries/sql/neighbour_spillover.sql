SELECT a.grid_id, a.ts, a.anomaly_score, count(b.anomaly_score)::INT AS neighbours,
       (count(*) FILTER (b.anomaly_score > 3))::INT AS anomalous_neighbours,
       avg(b.anomaly_score) AS mean_neighbour_score,
       CASE WHEN neighbours = 0 THEN 'unknown' WHEN anomalous_neighbours > 0 THEN 'area_wide'
            ELSE 'localized' END AS pattern
FROM anomaly_scores a
LEFT JOIN neighbour_pairs p ON p.grid_id = a.grid_id
LEFT JOIN anomaly_scores b ON b.grid_id = p.neighbour AND b.ts = a.ts
WHERE a.anomaly_score > 3
GROUP BY a.grid_id, a.ts, a.anomaly_score
