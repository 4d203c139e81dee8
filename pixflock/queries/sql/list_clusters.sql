WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster, label FROM assignments)
SELECT feature, model, cluster, (row_number() OVER (run ORDER BY cluster))::INTEGER AS position,
       count(*) AS n_members, count(DISTINCT label) AS n_labels, count(*) / sum(count(*)) OVER run AS share
FROM runs GROUP BY feature, model, cluster WINDOW run AS (PARTITION BY feature, model)
