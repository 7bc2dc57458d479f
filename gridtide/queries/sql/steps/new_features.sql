WITH seen AS (
    SELECT f.grid_id, f.ts, o.total_activity AS total, o.internet_activity AS internet,
           o.ts >= f.ts - INTERVAL 23 HOURS AS recent, o.ts <= f.ts - INTERVAL 24 HOURS AS earlier
    FROM new_hours f
    JOIN (SELECT * FROM history UNION ALL SELECT * FROM new_hours) o
      ON o.grid_id = f.grid_id AND o.ts BETWEEN f.ts - INTERVAL 168 HOURS AND f.ts
)
SELECT grid_id, ts AS feature_timestamp, avg(total) FILTER (recent) AS avg_activity,
       coalesce(avg_activity / nullif(avg(total) FILTER (earlier), 0) - 1, 0) AS activity_growth,
       (count(*) FILTER (recent AND total > 0))::INT AS active_hours,
       coalesce(max(total) FILTER (recent) / nullif(avg_activity, 0), 0) AS peak_ratio,
       stddev_pop(total) FILTER (recent) AS variability,
       coalesce(sum(internet) FILTER (recent) / nullif(sum(total) FILTER (recent), 0), 0) AS internet_share
FROM seen
GROUP BY grid_id, ts
