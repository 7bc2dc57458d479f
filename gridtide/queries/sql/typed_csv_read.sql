SELECT file_name AS source_file, nullif(fields[1], '') AS datetime, cellid, countrycode,
       numbers[1] AS smsin, numbers[2] AS smsout, numbers[3] AS callin, numbers[4] AS callout, numbers[5] AS internet,
       ts, hour(ts)::INT AS hour_of_day
FROM landed_lines
WHERE NOT is_header AND starts_with(file_name, 'sms-call-internet-') AND ends_with(file_name, '.csv')
