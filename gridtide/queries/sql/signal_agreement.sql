SELECT count(*) AS compared_rows,
       count(*) FILTER (anomaly_flag = rule_flag AND rule_flag = model_flag) AS all_agree,
       count(*) FILTER (rule_flag = model_flag) AS rule_model_agree,
       count(*) FILTER (rule_flag = anomaly_flag) AS rule_anomaly_agree,
       count(*) FILTER (anomaly_flag = model_flag) AS anomaly_model_agree
FROM signal_flags
