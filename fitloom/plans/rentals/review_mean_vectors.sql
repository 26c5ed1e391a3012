WITH reviews AS (
    SELECT DISTINCT review_id, regexp_extract_all(lower(coalesce(comment_text, '')), '[\p{L}\p{N}_]+') AS words
    FROM listing_reviews
), cells AS (
    SELECT word, unnest(word_vector)::DOUBLE AS value, generate_subscripts(word_vector, 1) AS place FROM lexicon
    WHERE lang = 'trg' AND len(word_vector) = 25 AND len(list_filter(word_vector, lambda x: isfinite(x))) = 25
), means AS (
    SELECT review_id, place, count(*) AS n_known, avg(value) AS value
    FROM (SELECT review_id, unnest(words) AS word FROM reviews) JOIN cells USING (word) GROUP BY review_id, place
), vectors AS (
    SELECT review_id, n_known, list(value ORDER BY place) AS mean_vector FROM means GROUP BY ALL
)
SELECT review_id, len(words)::INT AS n_words, coalesce(n_known, 0)::INT AS n_known,
    coalesce(mean_vector, list_resize([]::DOUBLE[], 25, 0)) AS mean_vector
FROM reviews LEFT JOIN vectors USING (review_id)
