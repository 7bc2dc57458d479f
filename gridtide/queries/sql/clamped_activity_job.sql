WITH summed AS (SELECT grid_id, ts, sum(COLUMNS(* EXCLUDE (grid_id, ts))) FROM clamped_records GROUP BY grid_id, ts)
SELECT grid_id, ts, ts::DATE AS activity_date, hour(ts)::INT AS hour_of_day, (dayofweek(ts) + 1)::INT AS day_of_week,
       sms_in, sms_out, call_in, call_out, internet_activity,
       sms_in + sms_out AS total_sms, call_in + call_out AS total_calls,
       total_sms + total_calls + internet_activity AS total_activity, len(shape)::INT AS ring_points
FROM summed LEFT JOIN shapes USING (grid_id)
