WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster FROM assignments),
points AS (
    SELECT image_id, vector::DOUBLE[] AS vector FROM vectors
    WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), members AS (
    SELECT *, count(*) OVER (PARTITION BY feature, model, cluster) AS size FROM runs JOIN points USING (image_id)
), means AS (
    SELECT feature, model, a.image_id, a.cluster, a.size, b.cluster AS other,
           sum(list_distance(a.vector, b.vector)) / greatest(1, count_if(a.image_id <> b.image_id)) AS mean
    FROM members a JOIN members b USING (feature, model) GROUP BY ALL
), scores AS (
    SELECT feature, model, cluster, min(mean) FILTER (other = cluster) AS inside,
           min(mean) FILTER (other <> cluster) AS outside,
           CASE WHEN size = 1 OR inside = outside THEN 0
                ELSE (outside - inside) / greatest(inside, outside) END AS score
    FROM means GROUP BY feature, model, cluster, size, image_id
), clusters AS (
    SELECT feature, model, cluster, count(*) AS n, avg(score) AS silhouette, min(score) AS worst,
           count(*) OVER run BETWEEN 2 AND sum(count(*)) OVER run - 1 AS scorable
    FROM scores GROUP BY feature, model, cluster WINDOW run AS (PARTITION BY feature, model)
)
SELECT feature, model, cluster, n,
       CASE WHEN scorable THEN silhouette END AS silhouette, CASE WHEN scorable THEN worst END AS worst
FROM clusters
