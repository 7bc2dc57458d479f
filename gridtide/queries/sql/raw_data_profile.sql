SELECT count(*) AS row_count, count(*) - count(ts) AS missing_times, count(DISTINCT ts) AS distinct_times,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) - count(cellid) AS missing_grids, count(DISTINCT cellid) AS distinct_grids,
       count(*) FILTER (negative) AS negative_rows,
       coalesce(list_sort(list(DISTINCT countrycode) FILTER (countrycode IS NOT NULL)), []) AS country_codes,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM raw_activity)) AS repeated_rows
FROM timed_records
