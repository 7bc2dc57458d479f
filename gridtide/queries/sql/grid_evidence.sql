SELECT *, [gap FOR gap IN [if(current_activity IS NULL, 'current', NULL),
                           if(baseline_activity IS NULL, 'baseline', NULL),
                           if(anomaly_score IS NULL, 'anomaly', NULL),
                           if(area_state IS NULL, 'status', NULL),
                           if(centroid_latitude IS NULL, 'location', NULL)] IF gap IS NOT NULL] AS missing
FROM cell_evidence
