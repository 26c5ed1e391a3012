WITH reviews AS (SELECT DISTINCT * FROM listing_reviews)
SELECT review_id, row_number() OVER (ORDER BY review_date NULLS LAST, review_id) - 1 AS row_index, review_date
FROM reviews
QUALIFY row_index >= count(*) OVER () // 10 AND row_index < count(*) OVER () - count(*) OVER () // 10
