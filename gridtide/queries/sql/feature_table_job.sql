SELECT * EXCLUDE (earlier_mean) RENAME (ts AS feature_timestamp) FROM trailing_features
