SELECT grid_id, ts AS feature_timestamp, label_timestamp,
       avg_activity, activity_growth, active_hours, peak_ratio, variability, internet_share,
       (outcome >= (SELECT quantile_cont(total_activity, 0.75) FROM history))::INT AS high_activity, split
FROM next_hours JOIN trailing_features USING (grid_id, ts)
