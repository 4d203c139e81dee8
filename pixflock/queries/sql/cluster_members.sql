WITH run AS (SELECT DISTINCT * FROM assignments WHERE feature = 'resnet50' AND model = 'kmeans')
SELECT image_id, cluster, x, y, z, label, image_path, count(*) OVER () AS cluster_size
FROM run WHERE cluster = (SELECT min(cluster) FROM run)
