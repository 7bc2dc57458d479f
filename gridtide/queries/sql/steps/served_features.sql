WITH newest AS (SELECT * FROM trailing_features QUALIFY ts = max(ts) OVER (PARTITION BY grid_id))
SELECT * EXCLUDE (earlier_mean) RENAME (ts AS feature_timestamp),
       (SELECT if(count(*) >= 24, 'OK', 'PARTIAL') FROM history h
        WHERE h.grid_id = n.grid_id AND h.ts >= n.ts - INTERVAL 23 HOURS) AS data_quality_status,
       round(date_diff('microsecond', ts, max(ts) OVER ()) / 36e6) / 100 AS freshness_hours
FROM newest n
