WITH points AS (
    SELECT image_id, vector::DOUBLE[] AS vector FROM vectors
    WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), listed AS (
    SELECT a.image_id AS src, b.image_id AS dst, list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b ON a.image_id <> b.image_id
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY distance, dst)
        < least(20, (SELECT count(*) - 1 FROM points))
)
SELECT src, dst, count(*) / 2 AS weight, min(distance) AS distance
FROM (SELECT * FROM listed UNION ALL SELECT dst, src, distance FROM listed) GROUP BY src, dst
