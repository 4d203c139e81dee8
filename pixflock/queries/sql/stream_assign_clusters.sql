WITH changes AS (
    SELECT DISTINCT ON (change_id) change_id, image_id, label, changed_at, vector::DOUBLE[] AS vector
    FROM vector_changes
    WHERE NOT deleted AND len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), nearest AS (
    SELECT change_id, image_id, label, changed_at, center_id,
           list_sum([(p[1] - p[2]) ** 2 FOR p IN list_zip(vector, center)]) AS d2
    FROM changes, stored_centers
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY d2, center_id) = 1
)
SELECT change_id, image_id, changed_at, center_id, d2 FROM nearest
