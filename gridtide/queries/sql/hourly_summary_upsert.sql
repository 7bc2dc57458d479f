SELECT * EXCLUDE (total_sms, total_calls, total_activity)
FROM (
    SELECT *, 'updated' AS action FROM arrived_hours SEMI JOIN history USING (grid_id, ts)
    UNION ALL
    SELECT *, 'inserted' FROM arrived_hours ANTI JOIN history USING (grid_id, ts)
    UNION ALL
    SELECT *, 'kept' FROM history ANTI JOIN arrived_hours USING (grid_id, ts)
)
