SELECT grid_id, ts,
       sum(if(kind = 'sms_in', amount, 0)) AS sms_in, sum(if(kind = 'sms_out', amount, 0)) AS sms_out,
       sum(if(kind = 'call_in', amount, 0)) AS call_in, sum(if(kind = 'call_out', amount, 0)) AS call_out,
       sum(if(kind = 'internet', amount, 0)) AS internet_activity,
       sum(amount) AS total_activity, count(*) AS event_count
FROM usable_events
WHERE on_time
GROUP BY grid_id, ts
