WITH walked AS (
    SELECT lower(feature) AS feature, lower(model) AS model, cluster, image_id, image_path,
           list_reduce(string_split(image_path, '/'), lambda kept, name: CASE
               WHEN name IN ('', '.') THEN kept
               WHEN name = '..' AND kept != '' AND NOT ends_with(kept, '/..') THEN regexp_replace(kept, '/[^/]*$', '')
               WHEN name = '..' AND starts_with(image_path, '/') THEN kept
               ELSE kept || '/' || name
           END, '') AS steps
    FROM (SELECT DISTINCT * FROM assignments)
), members AS (
    SELECT feature, model, cluster, image_id, coalesce(md5(content), '') AS digest,
           row_number() OVER (own ORDER BY image_id) - 1 AS position, count(*) OVER own AS n_members
    FROM walked
    LEFT JOIN image_files ON path = nullif(if(starts_with(image_path, '/'), steps, steps[2:]), '')
    WINDOW own AS (PARTITION BY feature, model, cluster)
)
SELECT feature, model, cluster, position // 9 AS page, n_members,
       list(image_id ORDER BY position) AS image_ids, list(digest ORDER BY position) AS file_md5s,
       count_if(digest = '')::INTEGER AS n_missing
FROM members
GROUP BY ALL
