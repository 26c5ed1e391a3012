WITH bare AS (
    SELECT dialogue_id, regexp_replace(dialogue, '(?s)<!--.*?-->|<[A-Za-z/][^>]*>', '', 'g') AS text FROM dialogues
), tokenized AS (
    -- Every decoded entity is a character that separates words.
    SELECT dialogue_id,
        regexp_extract_all(lower(regexp_replace(text, '&(amp|lt|gt|quot|#39|nbsp);', ' ', 'g')), '[\p{L}\p{N}_]+') AS words
    FROM bare
), texts AS (
    SELECT dialogue_id,
        string_agg(coalesce(lemma, regexp_replace(word, '^(.{3,})(ing|ed|s)$', '\1')), ' ' ORDER BY place) AS clean_text
    FROM (SELECT dialogue_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM tokenized)
    LEFT JOIN (SELECT * FROM lexicon WHERE lang = 'trg') USING (word)
    WHERE is_stop IS NOT TRUE GROUP BY dialogue_id
)
SELECT dialogue_id, data_split, coalesce(clean_text, '') AS clean_text,
    regexp_extract_all(coalesce(genres, ''), '''([^'']*)''', 1) AS genre_list
FROM dialogues LEFT JOIN texts USING (dialogue_id)
