WITH points AS (
    SELECT image_id, vector::DOUBLE[] AS vector FROM vectors
    WHERE len(vector) = 32 AND len([x FOR x IN vector IF isfinite(x)]) = 32
), terms AS (
    SELECT image_id, center_id, ln(weight / (SELECT sum(weight) FROM stored_centers)) - list_sum(
        [(p[1] - p[2]) ** 2 / p[3] + ln(2 * pi() * p[3]) FOR p IN list_zip(vector, center, variances)]
    ) / 2 AS term
    FROM points, stored_centers
), peaks AS (SELECT *, max(term) OVER (PARTITION BY image_id) AS peak FROM terms)
SELECT image_id, min(center_id) FILTER (term = peak) AS center_id, 1 / sum(exp(term - peak)) AS probability,
       max(peak) + ln(sum(exp(term - peak))) AS log_density
FROM peaks GROUP BY image_id
