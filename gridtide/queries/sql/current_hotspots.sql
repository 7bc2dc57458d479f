SELECT row_number() OVER (ORDER BY total_activity DESC, grid_id)::INT AS rank, grid_id, ts,
       total_sms AS sms_activity, total_calls AS call_activity, internet_activity, total_activity,
       'high_activity' AS status
FROM latest_hour
QUALIFY rank <= 10
