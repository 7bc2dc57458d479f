SELECT source_file, count(*) AS input_rows,
       count(*) FILTER (keyed AND NOT negative) AS clean_rows,
       input_rows - clean_rows AS rejected_rows,
       count(DISTINCT cellid) FILTER (keyed AND NOT negative) AS clean_grids,
       count(*) FILTER (smsin IS NULL OR isnan(smsin)) AS sms_in_nulls,
       count(*) FILTER (smsout IS NULL OR isnan(smsout)) AS sms_out_nulls,
       count(*) FILTER (callin IS NULL OR isnan(callin)) AS call_in_nulls,
       count(*) FILTER (callout IS NULL OR isnan(callout)) AS call_out_nulls,
       count(*) FILTER (internet IS NULL OR isnan(internet)) AS internet_activity_nulls,
       sms_in_nulls + sms_out_nulls + call_in_nulls + call_out_nulls + internet_activity_nulls AS nulls_handled
FROM timed_records
GROUP BY source_file
