SELECT ts, grid_id, greatest(COLUMNS(['sms_in', 'sms_out', 'call_in', 'call_out', 'internet_activity']), 0)
FROM keyed_records
