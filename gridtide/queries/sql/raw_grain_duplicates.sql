SELECT ts, grid_id, country_code, count(*) AS row_count,
       count(DISTINCT (sms_in, sms_out, call_in, call_out, internet_activity)) AS distinct_versions
FROM keyed_records
GROUP BY ts, grid_id, country_code
HAVING count(*) > 1
