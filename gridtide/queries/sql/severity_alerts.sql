SELECT ts, row_number() OVER (PARTITION BY ts ORDER BY total_activity DESC, grid_id)::INT AS rank, grid_id,
       CASE WHEN total_activity >= 5000 THEN 'critical' WHEN total_activity >= 3000 THEN 'high'
            ELSE 'medium' END AS severity,
       'open' AS status, total_sms AS sms_activity, total_calls AS call_activity, internet_activity, total_activity
FROM history
QUALIFY rank <= 10
