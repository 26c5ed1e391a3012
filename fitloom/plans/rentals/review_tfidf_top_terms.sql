WITH reviews AS (SELECT DISTINCT * FROM listing_reviews), tokens AS (
    SELECT review_id, unnest(string_split(regexp_replace(lower(comment_text), '[^a-z _]', '', 'g'), ' ')) AS token
    FROM reviews
), counts AS (
    SELECT review_id, token, count(*) AS term_freq FROM tokens GROUP BY ALL
), kept AS (
    SELECT token, count(*) AS doc_freq FROM counts GROUP BY token ORDER BY doc_freq DESC, token LIMIT 100
)
SELECT review_id, token, term_freq, doc_freq,
    term_freq * ln((SELECT count(*) FROM reviews) / (doc_freq + 1) + 1) AS tfidf
FROM counts JOIN kept USING (token)
