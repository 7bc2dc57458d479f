SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime, cell_id AS cellid, country_code AS countrycode,
       sum(amount) FILTER (kind = 'sms_in') AS smsin, sum(amount) FILTER (kind = 'sms_out') AS smsout,
       sum(amount) FILTER (kind = 'call_in') AS callin, sum(amount) FILTER (kind = 'call_out') AS callout,
       sum(amount) FILTER (kind = 'internet') AS internet
FROM usable_events
GROUP BY ALL
