WITH points AS (SELECT grid_id, unnest(shape) AS point FROM shapes)
SELECT DISTINCT a.grid_id, b.grid_id AS neighbour
FROM points a JOIN points b ON a.point = b.point AND a.grid_id <> b.grid_id
