WITH usable AS (
    SELECT image_id, vector::DOUBLE[] AS vector FROM descriptors
    WHERE len(vector) = 384 AND len([x FOR x IN vector IF isfinite(x)]) = 384
), cells AS (
    SELECT image_id, generate_subscripts(vector, 1) AS dimension, unnest(vector) AS x FROM usable
), moments AS (
    SELECT dimension, favg(x) AS mean, stddev_pop(x) AS deviation, min(x) = max(x) AS constant
    FROM cells GROUP BY dimension
)
SELECT image_id, list(CASE WHEN constant THEN 0 ELSE (x - mean) / deviation END ORDER BY dimension) AS vector
FROM cells JOIN moments USING (dimension) GROUP BY image_id
