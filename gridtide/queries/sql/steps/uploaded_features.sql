WITH documents AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.features[*]') AS listed FROM grid_uploads
), single AS (
    SELECT upload_id, uploaded_at, unnest(listed) AS feature, generate_subscripts(listed, 1) - 1 AS feature_index
    FROM documents
), parsed AS (
    SELECT upload_id, uploaded_at, feature_index::INT AS feature_index,
           CASE WHEN json_type(feature, '$.properties.cellId') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(feature -> '$.properties.cellId' AS BIGINT) END AS grid_id,
           json_array_length(feature, '$.geometry.coordinates')::INT AS ring_count,
           feature -> '$.geometry.coordinates[0]' AS ring_text,
           try_cast(ring_text AS DOUBLE[][]) AS ring
    FROM single
)
SELECT upload_id, feature_index, grid_id, ring_count, len(ring)::INT AS ring_points,
       list_avg([point[1] FOR point IN ring]) AS centroid_longitude,
       list_avg([point[2] FOR point IN ring]) AS centroid_latitude,
       uploaded_at
FROM parsed
WHERE grid_id IS NOT NULL AND regexp_full_match(ring_text::VARCHAR, '\[(\[[-+.\deE]+,[-+.\deE]+\],?)+\]')
