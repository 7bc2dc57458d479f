WITH spread AS (
    SELECT unnest(['baseline_activity', 'absolute_deviation', 'pct_deviation', 'anomaly_score', 'baseline_confidence'])
               AS measure,
           unnest([baseline_activity, absolute_deviation, pct_deviation, anomaly_score, baseline_confidence]) AS value
    FROM (SELECT 1) LEFT JOIN anomaly_scores ON true
)
SELECT measure, count(*) FILTER (isfinite(value)) AS value_count, count(value) - value_count AS bad_count,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM spread
GROUP BY measure
