WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), grams AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM split)
), frequent AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM grams GROUP BY ALL HAVING count(*) >= 30
), inside AS (
    SELECT lang, f, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM (SELECT *, unnest(range(2, len(words))) AS size FROM frequent)
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM frequent c
    WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 80 * c.f)
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * c.f // (head.f + tail.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
