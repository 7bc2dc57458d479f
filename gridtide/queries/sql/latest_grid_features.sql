SELECT * FROM served_features
