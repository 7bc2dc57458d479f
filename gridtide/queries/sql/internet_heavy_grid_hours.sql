SELECT row_number() OVER (ORDER BY internet_share DESC, grid_id, ts)::INT AS rank, *
FROM (
    SELECT grid_id, ts, internet_activity, total_activity,
           round(1e4 * internet_activity / total_activity) / 1e4 AS internet_share
    FROM history
    WHERE total_activity > 0 AND internet_activity / total_activity > 0.5
)
QUALIFY rank <= 20
