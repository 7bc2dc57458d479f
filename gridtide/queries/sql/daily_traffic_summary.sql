SELECT activity_date, sum(total_sms) AS total_sms, sum(total_calls) AS total_calls,
       sum(internet_activity) AS internet_activity, sum(total_activity) AS total_activity
FROM kept_records
GROUP BY activity_date
