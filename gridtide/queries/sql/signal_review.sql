SELECT *, if(anomaly_flag = rule_flag AND rule_flag = model_flag, 'AGREE', 'DISAGREE') AS verdict FROM signal_flags
