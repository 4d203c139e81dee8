WITH changes AS (
    SELECT DISTINCT ON (change_id) change_id, image_id, label, changed_at, vector::DOUBLE[] AS vector
    FROM vector_changes
    WHERE NOT deleted AND len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), nearest AS (
    SELECT change_id, image_id, label, changed_at, center_id,
           list_sum([(p[1] - p[2]) ** 2 FOR p IN list_zip(vector, center)]) AS d2
    FROM changes, stored_centers
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY d2, center_id) = 1
), dated AS (
    SELECT DATE '1970-01-01' + floor(epoch_us(changed_at) / 86400e6)::INTEGER AS day, label,
           center_id AS cluster, d2
    FROM nearest
), cells AS (
    SELECT day, label, cluster, count(*)::DOUBLE AS n,
           sum(count(*)) OVER (PARTITION BY day, label)::DOUBLE AS a,
           sum(count(*)) OVER (PARTITION BY day, cluster)::DOUBLE AS b,
           sum(count(*)) OVER (PARTITION BY day)::DOUBLE AS total
    FROM dated WHERE label IS NOT NULL GROUP BY day, label, cluster
), information AS (
    SELECT day, max(total)::BIGINT AS n, sum(n / total * ln(n * total / (a * b))) AS mi,
           sum(n / total * ln(total / a)) AS label_entropy, sum(n / total * ln(total / b)) AS cluster_entropy,
           bool_and(n = a AND n = b) AS identical
    FROM cells GROUP BY day
), purity AS (
    SELECT day, n,
           CASE WHEN label_entropy = 0 THEN 1 ELSE mi / label_entropy END AS homogeneity,
           CASE WHEN cluster_entropy = 0 THEN 1 ELSE mi / cluster_entropy END AS completeness,
           coalesce(2 * homogeneity * completeness / nullif(homogeneity + completeness, 0), 0) AS v_measure
    FROM information
),
days AS (SELECT day, count(*) AS n, avg(d2) AS mean_d2, count(label) AS n_labelled FROM dated GROUP BY day)
SELECT days.*, homogeneity, completeness, v_measure FROM days LEFT JOIN purity USING (day)
