WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster FROM assignments),
shared AS (
    SELECT a.feature AS feature_a, a.model AS model_a, b.feature AS feature_b, b.model AS model_b,
           a.cluster AS label, b.cluster
    FROM runs a JOIN runs b USING (image_id)
    WHERE a.feature < b.feature OR (a.feature = b.feature AND a.model < b.model)
), cells AS (
    SELECT feature_a, model_a, feature_b, model_b, label, cluster, count(*)::DOUBLE AS n,
           sum(count(*)) OVER (PARTITION BY feature_a, model_a, feature_b, model_b, label)::DOUBLE AS a,
           sum(count(*)) OVER (PARTITION BY feature_a, model_a, feature_b, model_b, cluster)::DOUBLE AS b,
           sum(count(*)) OVER (PARTITION BY feature_a, model_a, feature_b, model_b)::DOUBLE AS total
    FROM shared WHERE label IS NOT NULL GROUP BY feature_a, model_a, feature_b, model_b, label, cluster
), pairs AS (
    SELECT feature_a, model_a, feature_b, model_b, max(total) AS total, sum(n * (n - 1) / 2) AS in_both,
           sum(n * (a - 1) / 2) AS in_label, sum(n * (b - 1) / 2) AS in_cluster,
           in_label * in_cluster / nullif(max(total) * (max(total) - 1) / 2, 0) AS expected
    FROM cells GROUP BY feature_a, model_a, feature_b, model_b
)
SELECT feature_a, model_a, feature_b, model_b, total::BIGINT AS n,
       coalesce((in_both - expected) / nullif((in_label + in_cluster) / 2 - expected, 0), 1) AS ari
FROM pairs
