SELECT grid_id, hour(ts)::INT AS hour_of_day,
       count(country_code) AS country_records, count(DISTINCT country_code) AS distinct_countries
FROM keyed_records
GROUP BY ALL
