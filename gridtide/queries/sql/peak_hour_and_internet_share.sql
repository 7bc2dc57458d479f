SELECT *, (SELECT sum(internet_activity) / nullif(sum(total_activity), 0) FROM history) AS internet_share
FROM (
    SELECT ts::DATE AS peak_date, hour(ts)::INT AS peak_hour, sum(total_activity) AS peak_activity
    FROM history
    GROUP BY ALL
)
ORDER BY peak_activity DESC, peak_date, peak_hour
LIMIT 1
