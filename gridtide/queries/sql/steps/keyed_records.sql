SELECT ts, cellid AS grid_id, countrycode AS country_code, source_file, negative,
       if(NOT isnan(smsin), smsin, 0) AS sms_in,
       if(NOT isnan(smsout), smsout, 0) AS sms_out,
       if(NOT isnan(callin), callin, 0) AS call_in,
       if(NOT isnan(callout), callout, 0) AS call_out,
       if(NOT isnan(internet), internet, 0) AS internet_activity
FROM timed_records
WHERE keyed
