SELECT field, missing_values, missing_values / nullif(all_rows, 0) AS missing_share
FROM (
    SELECT count(*) AS all_rows,
           coalesce(count_if(COLUMNS(['datetime', 'cellid', 'countrycode']) IS NULL), 0)::BIGINT,
           coalesce(count_if(isnan(COLUMNS(['smsin', 'smsout', 'callin', 'callout', 'internet']))
                             IS NOT FALSE), 0)::BIGINT
    FROM raw_activity
) UNPIVOT (missing_values FOR field IN (datetime, cellid, countrycode, smsin, smsout, callin, callout, internet))
