WITH predictions AS (
    SELECT model_version, high_activity = 1 AS actual,
           intercept + w_avg_activity * avg_activity + w_activity_growth * activity_growth
           + w_active_hours * active_hours + w_peak_ratio * peak_ratio
           + w_variability * variability + w_internet_share * internet_share > 0 AS said
    FROM risk_models LEFT JOIN labelled_examples ON split = 'test'
)
SELECT model_version, count(actual) AS test_rows,
       count(*) FILTER (said AND actual) AS tp, count(*) FILTER (NOT said AND NOT actual) AS tn,
       count(*) FILTER (said AND NOT actual) AS fp, count(*) FILTER (NOT said AND actual) AS fn,
       coalesce((tp + tn) / nullif(test_rows, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce((tp + fn) / nullif(test_rows, 0), 0) AS base_rate,
       accuracy > 0.95 AS leakage_warning
FROM predictions
GROUP BY model_version
