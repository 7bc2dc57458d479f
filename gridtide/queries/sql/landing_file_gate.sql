SELECT * FROM gated_deliveries
