WITH deciding AS (
    SELECT * FROM vector_changes
    WHERE deleted OR (len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32)
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT image_id, label, vector, change_id FROM deciding WHERE NOT deleted
UNION ALL
SELECT image_id, label, vector, NULL FROM vectors ANTI JOIN deciding USING (image_id)
WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
