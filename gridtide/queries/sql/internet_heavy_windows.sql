SELECT row_number() OVER (ORDER BY internet_usage DESC, ts)::INT AS rank, *
FROM (SELECT ts, sum(internet_activity) AS internet_usage FROM history GROUP BY ts)
QUALIFY rank <= 20
