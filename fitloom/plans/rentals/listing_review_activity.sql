SELECT listing_id, count(DISTINCT review_id) AS frequency, count(DISTINCT reviewer_id) AS reviewers,
    (max(max(review_date)) OVER () - min(review_date))::INT AS days_since_first,
    (max(max(review_date)) OVER () - max(review_date))::INT AS days_since_last,
    (max(review_date) - min(review_date))::INT AS days_active
FROM listing_reviews GROUP BY listing_id
