WITH files AS (
    SELECT regexp_extract(path, '(?s)^(.*)/', 1) AS folder, lower(split_part(path, '/', -1)) AS name, content
    FROM result_files WHERE contains(path, '/')
), folders AS (SELECT folder, coalesce(list(name) FILTER (content <> ''), []) AS names FROM files GROUP BY folder),
flagged AS (
    SELECT folder, feature, model,
           list_contains(names, 'sweep_silhouette__' || feature || '__' || model || '.json') AS has_sweep,
           list_contains(names, 'save_clustering__' || feature || '__' || model || '.csv') AS has_clustering,
           list_contains(names, 'save_metric__' || feature || '__' || model || '.csv') AS has_metric
    FROM folders,
         unnest(['resnet50', 'dinov2', 'gray_histogram', 'hog', 'sift', 'glcm']) AS features(feature),
         unnest(['kmeans', 'spectral', 'gmm_diag', 'agglomerative']) AS models(model)
)
SELECT *, CASE WHEN has_sweep OR has_clustering OR has_metric THEN 'partial' ELSE 'missing' END AS status
FROM flagged WHERE NOT (has_sweep AND has_clustering AND has_metric)
