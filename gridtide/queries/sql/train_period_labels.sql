WITH learned AS (
    SELECT quantile_cont(total_activity, 0.75) AS threshold FROM history WHERE ts < (SELECT max(cut) FROM next_hours)
)
SELECT split, threshold, count(*) AS examples, count(*) FILTER (outcome >= threshold) AS positives,
       positives / examples AS base_rate, min(label_timestamp) AS first_label_ts, max(label_timestamp) AS last_label_ts
FROM next_hours JOIN learned ON true
GROUP BY split, threshold
