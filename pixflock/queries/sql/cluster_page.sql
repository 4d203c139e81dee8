WITH runs AS (SELECT DISTINCT feature, model, image_id, cluster FROM assignments),
numbered AS (
    SELECT *, row_number() OVER (members ORDER BY image_id) - 1 AS place, count(*) OVER members AS size
    FROM runs WINDOW members AS (PARTITION BY feature, model, cluster)
)
SELECT feature, model, image_id, cluster, place // 12 AS page, (place % 12)::INTEGER AS slot,
       (size + 11) // 12 AS n_pages
FROM numbered WHERE page = least(1, n_pages - 1)
