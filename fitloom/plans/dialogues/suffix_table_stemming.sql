WITH listed AS (
    SELECT * FROM lexicon WHERE lang = 'trg'
), rules AS (
    SELECT substr(word, shared + 1) AS ending, min(substr(lemma, shared + 1)) AS replacement
    FROM (SELECT word, lemma, unnest(range(1, length(word))) AS shared FROM listed)
    WHERE left(word, shared) = left(lemma, shared) GROUP BY ending
), bare AS (
    SELECT regexp_replace(dialogue, '(?s)<!--.*?-->|<[A-Za-z/][^>]*>', '', 'g') AS text FROM dialogues
), running AS (
    -- Every decoded entity is a character that separates words.
    SELECT unnest(
        regexp_extract_all(lower(regexp_replace(text, '&(amp|lt|gt|quot|#39|nbsp);', ' ', 'g')), '[\p{L}\p{N}_]+')
    ) AS word
    FROM bare
), terms AS (
    SELECT word AS term, lemma, count(*) AS occurrences
    FROM running LEFT JOIN listed USING (word) WHERE is_stop IS NOT TRUE GROUP BY ALL
), matches AS (
    SELECT term, ending, replacement FROM terms, rules
    WHERE lemma IS NULL AND ends_with(term, ending) AND length(term) - length(ending) >= 3
    QUALIFY length(ending) = max(length(ending)) OVER (PARTITION BY term)
)
SELECT term, occurrences,
    CASE WHEN lemma IS NOT NULL THEN 'lemma' WHEN ending IS NOT NULL THEN 'suffix' ELSE 'none' END AS method,
    ending AS matched_suffix,
    coalesce(lemma, left(term, length(term) - length(ending)) || replacement, term) AS base_form
FROM terms LEFT JOIN matches USING (term)
