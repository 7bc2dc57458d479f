WITH periods AS (
    SELECT grid_id, ts,
           avg(total_activity) OVER recent AS avg_activity,
           avg(total_activity) OVER earlier AS earlier_mean,
           count(*) FILTER (total_activity > 0) OVER recent AS active_hours,
           max(total_activity) OVER recent AS peak,
           stddev_pop(total_activity) OVER recent AS variability,
           sum(internet_activity) OVER recent / nullif(sum(total_activity) OVER recent, 0) AS share
    FROM history
    WINDOW recent AS (PARTITION BY grid_id ORDER BY ts RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW),
           earlier AS (PARTITION BY grid_id ORDER BY ts
                       RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 24 HOURS PRECEDING)
)
SELECT grid_id, ts, avg_activity,
       coalesce((avg_activity - earlier_mean) / nullif(earlier_mean, 0), 0) AS activity_growth,
       active_hours::INT AS active_hours,
       coalesce(peak / nullif(avg_activity, 0), 0) AS peak_ratio,
       variability, coalesce(share, 0) AS internet_share, earlier_mean
FROM periods
