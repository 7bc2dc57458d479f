SELECT * FROM new_features
