SELECT datetime, cellid, countrycode, smsin, smsout, callin, callout, internet, source_file,
       CASE WHEN cellid IS NULL THEN 'missing_grid' WHEN ts IS NULL THEN 'bad_timestamp'
            ELSE 'negative_value' END AS reason
FROM timed_records
WHERE negative OR NOT keyed
