SELECT e.grid_id, coalesce(e.anomaly_score > 3, false) AS anomalous,
       anomalous AND coalesce(earlier.anomaly_score > 3, false) AS sustained,
       len(rule_alerts) > 0 AS alerted, area_state,
       CASE WHEN e.current_activity IS NULL OR e.baseline_activity IS NULL
                 OR e.anomaly_score IS NULL OR area_state IS NULL THEN NULL
            WHEN anomalous AND (alerted OR sustained) AND area_state = 'HEALTHY' THEN 'HIGH'
            WHEN anomalous OR alerted THEN 'ATTENTION'
            ELSE 'NORMAL' END AS severity
FROM cell_evidence e
LEFT JOIN anomaly_scores earlier ON earlier.grid_id = e.grid_id AND earlier.ts = e.as_of - INTERVAL 1 HOUR
