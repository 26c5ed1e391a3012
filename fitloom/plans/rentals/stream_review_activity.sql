SELECT listing_id, count(DISTINCT review_id) AS frequency, min(review_date) AS first_review,
    max(review_date) AS last_review, (last_review - first_review)::INT AS days_active
FROM listing_reviews GROUP BY listing_id
