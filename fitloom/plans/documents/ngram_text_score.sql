WITH texts AS (
    SELECT true AS in_corpus, doc_id AS id, text FROM documents
    UNION
    SELECT false, review_id, comment_text FROM listing_reviews
), cleaned AS (
    SELECT in_corpus, id, regexp_extract_all(coalesce(array_to_string(list_filter(
        regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), '[\p{Z}\x09-\x0D\x{85}]+'),
        lambda word: regexp_full_match(word, '[a-z]+')), ' '), ''), '.') || [NULL] AS letters
    FROM texts
), grams AS (
    SELECT in_corpus, id, letter || lead(letter) OVER (PARTITION BY in_corpus, id ORDER BY place) AS gram
    FROM (SELECT in_corpus, id, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place FROM cleaned)
), corpus AS (
    SELECT gram, count(*) AS occurrences FROM grams WHERE in_corpus GROUP BY gram
)
SELECT id AS review_id, count(gram) AS n_grams, count(gram) - count(occurrences) AS n_unseen,
    coalesce(sum(ln(coalesce(occurrences, 2))) FILTER (gram IS NOT NULL), 0) AS score
FROM grams LEFT JOIN corpus USING (gram) WHERE NOT in_corpus GROUP BY id
