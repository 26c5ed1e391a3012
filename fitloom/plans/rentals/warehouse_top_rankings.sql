WITH scores AS (
    SELECT 'price' AS ranking, 1 AS places, listing_name, price AS score FROM listings
    UNION
    SELECT 'price_per_bed', 10, listing_name, price / beds FROM listings
)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY score DESC, listing_name NULLS LAST)::INT AS place,
    listing_name, score
FROM scores WHERE isfinite(score) QUALIFY place <= places
