WITH marked AS (
    SELECT *, 2 * epoch_us(ts) > epoch_us(min(ts) OVER ()) + epoch_us(max(ts) OVER ()) AS later FROM history
), distorted AS (
    SELECT grid_id, ts, later, if(later, 1000, 1) * total_activity AS total,
           if(later, 1000, 1) * internet_activity AS internet
    FROM marked
), rebuilt AS (
    SELECT grid_id, ts, later,
           [avg(total) OVER recent,
            coalesce(avg(total) OVER recent / nullif(avg(total) OVER earlier, 0) - 1, 0),
            count(*) FILTER (total > 0) OVER recent,
            coalesce(max(total) OVER recent / nullif(avg(total) OVER recent, 0), 0),
            stddev_pop(total) OVER recent,
            coalesce(sum(internet) OVER recent / nullif(sum(total) OVER recent, 0), 0)] AS second
    FROM distorted
    WINDOW recent AS (PARTITION BY grid_id ORDER BY ts RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW),
           earlier AS (PARTITION BY grid_id ORDER BY ts
                       RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 24 HOURS PRECEDING)
), paired AS (
    SELECT grid_id, later, second,
           [avg_activity, activity_growth, active_hours, peak_ratio, variability, internet_share] AS first
    FROM rebuilt JOIN trailing_features USING (grid_id, ts)
), compared AS (
    SELECT *, list_bool_or([abs(second[i] - first[i]) > 1e-6 * greatest(1, abs(first[i])) FOR i IN range(1, 7)])
                  AS changed
    FROM paired
)
SELECT grid_id, count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (changed AND NOT later) AS changed_before,
       count(*) FILTER (later) AS rows_after, count(*) FILTER (changed AND later) AS changed_after
FROM compared
GROUP BY grid_id
