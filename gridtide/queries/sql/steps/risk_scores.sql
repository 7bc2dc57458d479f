SELECT grid_id, ts,
       1 / (1 + exp(-(intercept + w_avg_activity * avg_activity + w_activity_growth * activity_growth
                      + w_active_hours * active_hours + w_peak_ratio * peak_ratio
                      + w_variability * variability + w_internet_share * internet_share))) AS risk_score,
       CASE WHEN risk_score >= 0.7 THEN 'HIGH' WHEN risk_score >= 0.4 THEN 'ATTENTION' ELSE 'NORMAL' END AS risk_level,
       model_version
FROM trailing_features JOIN newest_model ON true
