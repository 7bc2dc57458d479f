SELECT row_number() OVER (ORDER BY growth DESC NULLS LAST, grid_id)::INT AS rank, *
FROM (
    SELECT grid_id, ts AS as_of, total_activity AS current_activity, earlier_mean AS baseline_activity,
           total_activity / nullif(earlier_mean, 0) AS growth
    FROM trailing_features JOIN latest_hour USING (grid_id, ts)
)
QUALIFY rank <= 10
