SELECT grid_id,
       CASE WHEN area IS NOT NULL THEN 'no_geometry'
            WHEN grid_id < (SELECT min(cell_id) FROM grid_cells) OR grid_id > (SELECT max(cell_id) FROM grid_cells)
                THEN 'out_of_range'
            ELSE 'not_listed' END AS reason,
       count(*) AS record_count, sum(total_activity) AS total_activity
FROM kept_records LEFT JOIN shapes USING (grid_id)
WHERE shape IS NULL
GROUP BY grid_id, area
