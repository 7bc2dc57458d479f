SELECT grid_id, ts, ts::DATE AS activity_date, sms_in, sms_out, call_in, call_out, internet_activity, refreshed
FROM (
    SELECT *, true AS refreshed FROM arrived_hours
    UNION ALL
    SELECT *, false FROM history WHERE ts::DATE NOT IN (SELECT ts::DATE FROM arrived_hours)
)
