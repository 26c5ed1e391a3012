WITH bare AS (
    SELECT dialogue_id, regexp_replace(dialogue, '(?s)<!--.*?-->|<[A-Za-z/][^>]*>', '', 'g') AS text FROM dialogues
), tokenized AS (
    SELECT dialogue_id,
        regexp_extract_all(lower(regexp_replace(text, '&(amp|lt|gt|quot|#39|nbsp);', ' ', 'g')), '[\p{L}\p{N}_]+') AS words
    FROM bare
), terms AS (
    SELECT dialogue_id, row_number() OVER (PARTITION BY dialogue_id ORDER BY original_place) AS place,
        coalesce(lemma, regexp_replace(word, '^(.{3,})(ing|ed|s)$', '\1')) AS term
    FROM (SELECT dialogue_id, unnest(words) AS word, generate_subscripts(words, 1) AS original_place FROM tokenized)
    LEFT JOIN (SELECT * FROM lexicon WHERE lang = 'trg') USING (word)
    WHERE is_stop IS NOT TRUE
), reaches AS (
    SELECT dialogue_id, term AS word, place + unnest(range(-10, 0) || range(1, 11)) AS place FROM terms
), pairs AS (
    SELECT word, term AS neighbour, count(*)::DOUBLE AS n FROM reaches JOIN terms USING (dialogue_id, place) GROUP BY ALL
), compared AS (
    SELECT *, ln(n * sum(n) OVER () / (sum(n) OVER (PARTITION BY word) * sum(n) OVER (PARTITION BY neighbour))) AS information
    FROM pairs
)
SELECT word, neighbour, information * ln(1 + n) AS association FROM compared WHERE information > 0
