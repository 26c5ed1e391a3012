WITH reviews AS (SELECT DISTINCT * FROM listing_reviews), words AS (
    SELECT listing_id, unnest(regexp_extract_all(lower(coalesce(comment_text, '')), '[\p{L}\p{N}_]+') || [NULL]) AS word
    FROM reviews
), valued AS (
    SELECT listing_id, CASE WHEN word IS NOT NULL THEN coalesce(valence, 0) END AS valence
    FROM words LEFT JOIN (SELECT word, valence FROM lexicon WHERE lang = 'trg') USING (word)
)
SELECT listing_id, count(valence) AS n_words,
    coalesce(avg((valence > 0)::INT), 0) AS positive,
    coalesce(avg((valence < 0)::INT), 0) AS negative,
    coalesce(avg((valence = 0)::INT), 0) AS neutral,
    coalesce(sum(valence) / sqrt(sum(valence) ** 2 + 15), 0) AS compound
FROM valued GROUP BY listing_id
