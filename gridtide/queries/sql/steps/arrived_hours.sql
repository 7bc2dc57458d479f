SELECT grid_id, ts,
       sum(COLUMNS(['sms_in', 'sms_out', 'call_in', 'call_out', 'internet_activity',
                    'total_sms', 'total_calls', 'total_activity']))
FROM kept_records
GROUP BY grid_id, ts
