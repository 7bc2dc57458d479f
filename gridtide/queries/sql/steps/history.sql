SELECT grid_id, ts, sms_in, sms_out, call_in, call_out, internet_activity,
       sms_in + sms_out AS total_sms,
       call_in + call_out AS total_calls,
       total_sms + total_calls + internet_activity AS total_activity
FROM hourly_history
