SELECT * EXCLUDE (uploaded_at) FROM uploaded_features
