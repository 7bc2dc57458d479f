WITH settings AS (
    SELECT DISTINCT ts, setting, threshold::DOUBLE AS threshold
    FROM history JOIN (VALUES ('current', 3.0), ('trial', 2.1)) s(setting, threshold) ON true
), flags AS (
    SELECT ts, setting, grid_id,
           EXISTS (SELECT 1 FROM raised_alerts r WHERE r.grid_id = a.grid_id AND r.ts = a.ts) AS alerted,
           row_number() OVER (PARTITION BY ts, setting ORDER BY 0.6 * risk_score + 0.4 * anomaly_score DESC, grid_id)
               <= 20 AS listed
    FROM anomaly_scores a JOIN risk_scores USING (grid_id, ts) JOIN settings USING (ts)
    WHERE anomaly_score > threshold
), compared AS (
    SELECT *, listed AND bool_or(listed AND setting = 'current') OVER (PARTITION BY ts, grid_id) AS shared FROM flags
)
SELECT ts, setting, threshold, count(grid_id) AS flagged, count(*) FILTER (alerted) AS corroborated,
       corroborated / nullif(flagged, 0) AS agreement, (count(*) FILTER (shared))::INT AS list_overlap
FROM settings LEFT JOIN compared USING (ts, setting)
GROUP BY ts, setting, threshold
