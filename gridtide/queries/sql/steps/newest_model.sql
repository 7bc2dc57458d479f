SELECT * FROM risk_models ORDER BY trained_at DESC, model_version DESC LIMIT 1
