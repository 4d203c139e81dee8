WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster, label FROM assignments),
counts AS (SELECT feature, model, cluster, label, count(*) AS n FROM runs WHERE label IS NOT NULL GROUP BY ALL)
SELECT *, n / sum(n) OVER members AS share, (row_number() OVER (members ORDER BY n DESC, label))::INTEGER AS rank
FROM counts WINDOW members AS (PARTITION BY feature, model, cluster)
