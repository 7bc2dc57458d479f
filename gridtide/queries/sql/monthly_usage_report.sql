SELECT date_trunc('month', ts)::DATE AS month_start, grid_id,
       sum(total_sms) AS total_sms, sum(total_calls) AS total_calls,
       sum(internet_activity) AS internet_activity, sum(total_activity) AS total_activity,
       count(*) AS hours_reported, count(DISTINCT ts::DATE)::INT AS days_reported
FROM history
GROUP BY ALL
