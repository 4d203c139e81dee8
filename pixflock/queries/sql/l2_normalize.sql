WITH usable AS (
    SELECT image_id, vector::DOUBLE[] AS vector FROM descriptors
    WHERE len(vector) = 384 AND len([x FOR x IN vector IF isfinite(x)]) = 384
), measured AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM usable)
SELECT image_id, norm, [CASE WHEN norm = 0 THEN x ELSE x / norm END FOR x IN vector] AS vector FROM measured
