SELECT row_number() OVER (ORDER BY ts)::INT AS time_key, ts, ts::DATE AS activity_date,
       year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour_of_day,
       (dayofweek(ts) + 1)::INT AS day_of_week, dayname(ts) AS day_name
FROM (SELECT DISTINCT ts FROM history)
