SELECT lower(feature) AS feature, lower(model) AS model, image_id, x, y, z, nullif(label, '') AS label, cluster,
       coalesce(image_path, '') AS image_path
FROM (SELECT DISTINCT * FROM assignments)
