WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster, label FROM assignments),
cells AS (
    SELECT feature, model, label, cluster, count(*)::DOUBLE AS n,
           sum(count(*)) OVER (PARTITION BY feature, model, label)::DOUBLE AS a,
           sum(count(*)) OVER (PARTITION BY feature, model, cluster)::DOUBLE AS b,
           sum(count(*)) OVER (PARTITION BY feature, model)::DOUBLE AS total
    FROM runs WHERE label IS NOT NULL GROUP BY feature, model, label, cluster
), pairs AS (
    SELECT feature, model, max(total) AS total, sum(n * (n - 1) / 2) AS in_both,
           sum(n * (a - 1) / 2) AS in_label, sum(n * (b - 1) / 2) AS in_cluster,
           in_label * in_cluster / nullif(max(total) * (max(total) - 1) / 2, 0) AS expected
    FROM cells GROUP BY feature, model
)
SELECT feature, model, total::BIGINT AS n,
       coalesce((in_both - expected) / nullif((in_label + in_cluster) / 2 - expected, 0), 1) AS ari
FROM pairs
