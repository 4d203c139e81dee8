WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster, label FROM assignments),
cells AS (
    SELECT feature, model, label, cluster, count(*)::DOUBLE AS n,
           sum(count(*)) OVER (PARTITION BY feature, model, label)::DOUBLE AS a,
           sum(count(*)) OVER (PARTITION BY feature, model, cluster)::DOUBLE AS b,
           sum(count(*)) OVER (PARTITION BY feature, model)::DOUBLE AS total
    FROM runs WHERE label IS NOT NULL GROUP BY feature, model, label, cluster
), information AS (
    SELECT feature, model, max(total)::BIGINT AS n, sum(n / total * ln(n * total / (a * b))) AS mi,
           sum(n / total * ln(total / a)) AS label_entropy, sum(n / total * ln(total / b)) AS cluster_entropy,
           bool_and(n = a AND n = b) AS identical
    FROM cells GROUP BY feature, model
), possible_counts AS (
    SELECT feature, model, a, b, total,
           unnest(generate_series(greatest(1, a + b - total)::BIGINT, least(a, b)::BIGINT)) AS m
    FROM (SELECT DISTINCT feature, model, label, a, total FROM cells)
    JOIN (SELECT DISTINCT feature, model, cluster, b FROM cells) USING (feature, model)
), expectation AS (
    SELECT feature, model, sum(m / total * ln(total * m / (a * b)) * exp(
        lgamma(a + 1) + lgamma(b + 1) + lgamma(total - a + 1) + lgamma(total - b + 1) - lgamma(total + 1)
        - lgamma(m + 1) - lgamma(a - m + 1) - lgamma(b - m + 1) - lgamma(total - a - b + m + 1)
    )) AS emi
    FROM possible_counts GROUP BY feature, model
)
SELECT feature, model, n, mi, emi,
       CASE WHEN identical THEN 1 ELSE (mi - emi) / ((label_entropy + cluster_entropy) / 2 - emi) END AS ami
FROM information JOIN expectation USING (feature, model)
