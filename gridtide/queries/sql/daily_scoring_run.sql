WITH baselines AS (
    SELECT n.grid_id, n.ts, n.total_activity AS total,
           coalesce(median(o.total_activity) FILTER (hour(o.ts) = hour(n.ts)), median(o.total_activity)) AS baseline
    FROM new_hours n
    JOIN (SELECT * FROM history UNION ALL SELECT * FROM new_hours) o
      ON o.grid_id = n.grid_id AND o.ts <> n.ts AND o.ts::DATE <= n.ts::DATE
    GROUP BY ALL
), scored AS (
    SELECT f.grid_id, feature_timestamp AS ts, feature_timestamp::DATE AS run_date,
           1 / (1 + exp(-(intercept + w_avg_activity * avg_activity + w_activity_growth * activity_growth
                          + w_active_hours * active_hours + w_peak_ratio * peak_ratio
                          + w_variability * variability + w_internet_share * internet_share))) AS risk_score,
           if(risk_score >= 0.7, 'HIGH', if(risk_score >= 0.4, 'ATTENTION', 'NORMAL')) AS risk_level, model_version,
           if(baseline = 0, 0, abs(total - baseline) / baseline) AS anomaly_score,
           CASE WHEN total > baseline THEN 'HIGH' WHEN total < 0.5 * baseline THEN 'LOW'
                WHEN baseline IS NOT NULL THEN 'NORMAL' END AS anomaly_direction
    FROM new_features f JOIN newest_model ON true
    LEFT JOIN baselines b ON b.grid_id = f.grid_id AND b.ts = feature_timestamp
), ranked AS (
    SELECT grid_id, ts,
           row_number() OVER (
               PARTITION BY run_date ORDER BY 0.6 * risk_score + 0.4 * coalesce(anomaly_score, 0) DESC, grid_id, ts
           )::INT AS attention_rank
    FROM scored
    WHERE risk_level <> 'NORMAL'
    QUALIFY attention_rank <= 20
)
SELECT * FROM scored LEFT JOIN ranked USING (grid_id, ts)
