WITH checked AS (
    SELECT request_id, grid_id, feature_timestamp, model_version,
           [name FOR name IN [if(isfinite(avg_activity), NULL, 'avg_activity'),
                              if(isfinite(activity_growth), NULL, 'activity_growth'),
                              if(active_hours BETWEEN 0 AND 24, NULL, 'active_hours'),
                              if(isfinite(peak_ratio), NULL, 'peak_ratio'),
                              if(isfinite(variability), NULL, 'variability'),
                              if(isfinite(internet_share), NULL, 'internet_share')] IF name IS NOT NULL] AS errors,
           coalesce(isfinite(internet_share) AND internet_share NOT BETWEEN 0 AND 1, false) AS share_warning,
           intercept + w_avg_activity * avg_activity + w_activity_growth * activity_growth
           + w_active_hours * active_hours + w_peak_ratio * peak_ratio
           + w_variability * variability + w_internet_share * internet_share AS z
    FROM risk_requests JOIN newest_model ON true
), scored AS (
    SELECT *, CASE WHEN len(errors) = 0 THEN 1 / (1 + exp(-z)) END AS score FROM checked
)
SELECT request_id, grid_id, feature_timestamp, errors, share_warning, round(score, 4) AS risk_score,
       CASE WHEN score >= 0.7 THEN 'HIGH' WHEN score >= 0.4 THEN 'ATTENTION' WHEN score >= 0 THEN 'NORMAL' END
           AS risk_level,
       if(score IS NULL, NULL, model_version) AS model_version
FROM scored
