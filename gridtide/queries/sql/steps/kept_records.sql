SELECT ts, grid_id, country_code, sms_in, sms_out, call_in, call_out, internet_activity,
       sms_in + sms_out AS total_sms,
       call_in + call_out AS total_calls,
       total_sms + total_calls + internet_activity AS total_activity,
       ts::DATE AS activity_date, hour(ts)::INT AS hour_of_day, (dayofweek(ts) + 1)::INT AS day_of_week,
       source_file
FROM keyed_records
WHERE NOT negative
