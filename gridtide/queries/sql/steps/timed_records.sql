SELECT *,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND datetime >= '0001'
            THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
       coalesce(smsin < 0 OR smsout < 0 OR callin < 0 OR callout < 0 OR internet < 0, false) AS negative,
       cellid IS NOT NULL AND ts IS NOT NULL AS keyed
FROM raw_activity
