WITH names AS (
    SELECT unnest(['avg_activity', 'activity_growth', 'active_hours', 'peak_ratio', 'variability', 'internet_share'])
               AS feature,
           unnest(range(1, 7)) AS place
), spread AS (
    SELECT unnest([avg_activity, activity_growth, active_hours, peak_ratio, variability, internet_share]) AS value,
           unnest(range(1, 7)) AS place
    FROM trailing_features
)
SELECT feature, count(*) FILTER (isfinite(value)) AS value_count, count(spread.place) - value_count AS bad_count,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM names LEFT JOIN spread ON names.place = spread.place
GROUP BY feature
