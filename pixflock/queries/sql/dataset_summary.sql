WITH usable AS (
    SELECT label FROM vectors WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), classes AS (SELECT count(*) AS n FROM usable WHERE label IS NOT NULL GROUP BY label)
SELECT (SELECT count(*) FROM vectors) AS n_rows, (SELECT count(*) FROM usable) AS n_usable,
       (SELECT count(*) FROM usable WHERE label IS NULL) AS n_unlabelled,
       count(*) AS n_classes, min(n) AS smallest_class, max(n) AS largest_class
FROM classes
