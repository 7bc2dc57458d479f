WITH pairs AS (
    SELECT a.grid_id, a.ts, b.ts AS label_timestamp, b.total_activity AS outcome
    FROM history a JOIN history b ON a.grid_id = b.grid_id AND b.ts = a.ts + INTERVAL 1 HOUR
), span AS (
    SELECT epoch_us(min(label_timestamp)) AS low, epoch_us(max(label_timestamp)) AS high FROM pairs
)
SELECT pairs.*, date_trunc('day', make_timestamp(low + (high - low) * 7 // 10)) AS cut,
       if(label_timestamp < cut, 'train', 'test') AS split
FROM pairs JOIN span ON true
