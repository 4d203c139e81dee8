SELECT image_id, label,
       CASE WHEN label IS NOT NULL THEN dense_rank() OVER (ORDER BY label NULLS LAST) - 1 END::INTEGER AS label_id
FROM vectors
