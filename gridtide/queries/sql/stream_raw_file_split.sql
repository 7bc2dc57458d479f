SELECT source_file, 'clean' AS sink, count(*) AS row_count, sum(total_activity) AS total_activity
FROM kept_records GROUP BY source_file
UNION ALL
SELECT source_file, 'rejected', count(*), NULL FROM timed_records WHERE negative OR NOT keyed GROUP BY source_file
