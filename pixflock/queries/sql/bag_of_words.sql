WITH usable AS (
    SELECT DISTINCT ON (photo_id, kp) photo_id, kp, descriptor::DOUBLE[] AS descriptor FROM keypoints
    WHERE len(descriptor) = 128 AND len([x FOR x IN descriptor IF isfinite(x)]) = 128
), nearest AS (
    SELECT photo_id, word_id, list_distance(descriptor, center) AS distance FROM usable, visual_words
    QUALIFY row_number() OVER (PARTITION BY photo_id, kp ORDER BY distance, word_id) = 1
), counts AS (SELECT photo_id, word_id, count(*) AS n FROM nearest GROUP BY ALL),
bags AS (
    SELECT photo_id, coalesce(sum(n), 0)::BIGINT AS n_keypoints, list(coalesce(n, 0) ORDER BY word_id) AS bag
    FROM (SELECT photo_id, word_id FROM photos, visual_words) LEFT JOIN counts USING (photo_id, word_id)
    GROUP BY photo_id
)
SELECT photo_id, n_keypoints, [n / (n_keypoints + 1e-7) FOR n IN bag] AS vector FROM bags
