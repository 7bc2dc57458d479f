WITH a AS (
    SELECT grid_id, ts, total_sms AS sms_a, total_calls AS calls_a, total_activity AS total_a FROM arrived_hours
), b AS (
    SELECT grid_id, date_trunc('hour', ts) AS ts, sum(sms_in + sms_out) AS sms_b, sum(call_in + call_out) AS calls_b,
           sum(sms_in + sms_out + call_in + call_out + internet_activity) AS total_b
    FROM clamped_records
    GROUP BY ALL
)
SELECT grid_id, ts,
       CASE WHEN total_b IS NULL THEN 'only_a' WHEN total_a IS NULL THEN 'only_b' ELSE 'differs' END AS status,
       sms_a, sms_b, calls_a, calls_b, total_a, total_b
FROM a FULL JOIN b USING (grid_id, ts)
WHERE status <> 'differs' OR round(sms_a, 5) <> round(sms_b, 5)
   OR round(calls_a, 5) <> round(calls_b, 5) OR round(total_a, 5) <> round(total_b, 5)
