WITH slots AS (
    SELECT pair_id, unnest(range(20)) AS place,
        unnest(regexp_extract_all(lower(trg), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\x09-\x0D\x{85}]+')[1:20]) AS word
    FROM sentence_pairs
), known AS (
    SELECT word, word_vector FROM lexicon
    WHERE lang = 'trg' AND len(word_vector) = 25 AND len(list_filter(word_vector, lambda x: isfinite(x))) = 25
)
SELECT pair_id, count(word)::INT AS n_tokens, (count(word) - count(word_vector))::INT AS n_unknown,
    flatten(list(coalesce(word_vector, list_resize([]::FLOAT[], 25, (word IS NULL)::INT)) ORDER BY place)) AS block
FROM slots LEFT JOIN known USING (word) GROUP BY pair_id
