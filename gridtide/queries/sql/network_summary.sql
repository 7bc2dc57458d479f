WITH seen AS (
    SELECT as_of, history.* FROM (SELECT max(ts) AS as_of FROM history GROUP BY ts::DATE) JOIN history ON ts <= as_of
), peaks AS (
    SELECT as_of, hour(ts)::INT AS peak_hour FROM seen GROUP BY as_of, peak_hour
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY sum(total_activity) DESC, peak_hour) = 1
), leaders AS (
    SELECT as_of, grid_id AS top_grid FROM seen GROUP BY as_of, grid_id
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY sum(total_activity) DESC, grid_id) = 1
)
SELECT as_of, sum(total_activity) AS total_activity, count(DISTINCT grid_id) AS active_grids, peak_hour, top_grid
FROM seen JOIN peaks USING (as_of) JOIN leaders USING (as_of)
GROUP BY ALL
