SELECT row_number() OVER (ORDER BY activity_growth DESC, grid_id)::INT AS rank, grid_id, ts AS as_of,
       avg_activity AS current_activity, avg_activity / nullif(1 + activity_growth, 0) AS baseline_activity,
       activity_growth AS growth, 'sharp increase vs baseline' AS label
FROM trailing_features JOIN latest_hour USING (grid_id, ts)
QUALIFY rank <= 10
