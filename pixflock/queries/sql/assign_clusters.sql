WITH points AS (
    SELECT image_id, vector::DOUBLE[] AS vector FROM vectors
    WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), nearest AS (
    SELECT image_id, center_id, list_sum([(p[1] - p[2]) ** 2 FOR p IN list_zip(vector, center)]) AS d2
    FROM points, stored_centers
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY d2, center_id) = 1
)
SELECT * FROM nearest
