WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster, label FROM assignments),
points AS (
    SELECT image_id, vector::DOUBLE[] AS vector FROM vectors
    WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), cells AS (
    SELECT runs.*, generate_subscripts(vector, 1) AS dimension, unnest(vector) AS x
    FROM runs JOIN points USING (image_id)
), gaps AS (SELECT *, x - avg(x) OVER (PARTITION BY feature, model, cluster, dimension) AS gap FROM cells),
distances AS (SELECT feature, model, cluster, image_id, label, sum(gap * gap) AS d2 FROM gaps GROUP BY ALL)
SELECT feature, model, cluster,
       (row_number() OVER (PARTITION BY feature, model, cluster ORDER BY round(d2, 9), image_id))::INTEGER AS rank,
       image_id, label, d2
FROM distances QUALIFY rank <= 9
