WITH priced AS (
    SELECT property_type, accommodates AS a, price AS b FROM listings WHERE accommodates IS NOT NULL AND isfinite(price)
), ranks AS (
    SELECT property_type,
        rank() OVER (PARTITION BY property_type ORDER BY a) + (count(*) OVER (PARTITION BY property_type, a) - 1) / 2 AS a,
        rank() OVER (PARTITION BY property_type ORDER BY b) + (count(*) OVER (PARTITION BY property_type, b) - 1) / 2 AS b
    FROM priced
), spearman AS (
    SELECT property_type, count(*) AS n, covar_pop(a, b) / nullif(stddev_pop(a) * stddev_pop(b), 0) AS spearman
    FROM ranks GROUP BY ALL
), cells AS (
    SELECT property_type, a, b, count(*)::DOUBLE AS weight FROM priced GROUP BY ALL
), kendall AS (
    SELECT p.property_type, sum(p.weight * q.weight * sign(p.a - q.a) * sign(p.b - q.b))
        / sqrt(sum(p.weight * q.weight) FILTER (p.a <> q.a) * sum(p.weight * q.weight) FILTER (p.b <> q.b)) AS kendall
    FROM cells p JOIN cells q ON p.property_type IS NOT DISTINCT FROM q.property_type GROUP BY ALL
)
SELECT s.*, k.kendall, avg(s.spearman) OVER () AS mean_spearman, avg(k.kendall) OVER () AS mean_kendall
FROM spearman s JOIN kendall k ON s.property_type IS NOT DISTINCT FROM k.property_type
