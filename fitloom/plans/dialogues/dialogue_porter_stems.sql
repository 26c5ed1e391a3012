WITH bare AS (
    SELECT dialogue_id, regexp_replace(dialogue, '(?s)<!--.*?-->|<[A-Za-z/][^>]*>', '', 'g') AS text FROM dialogues
), tokenized AS (
    SELECT dialogue_id,
        regexp_extract_all(lower(regexp_replace(text, '&(amp|lt|gt|quot|#39|nbsp);', ' ', 'g')), '[\p{L}\p{N}_]+') AS words
    FROM bare
), running AS (
    SELECT * FROM (SELECT dialogue_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM tokenized)
    WHERE word NOT IN (SELECT word FROM lexicon WHERE lang = 'trg' AND is_stop)
), marked AS (
    -- A y that acts as a consonant is written Y until the end.
    SELECT DISTINCT word, regexp_replace(regexp_replace(word, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS form
    FROM running WHERE length(word) > 2
), singular AS (
    SELECT word, regexp_replace(form, '(ss|i)es$|([^s])s$', '\1\2') AS form FROM marked
), uninflected AS (
    SELECT word, CASE
        WHEN ends_with(form, 'eed') THEN regexp_replace(form, '([aeiouy][^aeiouy].*ee)d$', '\1')
        WHEN stem = form OR NOT regexp_matches(stem, '[aeiouy]') THEN form
        WHEN regexp_matches(stem, '(at|bl|iz)$|^[^aeiouy]+[aeiouy][^aeiouywxY]$') THEN stem || 'e'
        WHEN stem[-1] = stem[-2] AND contains('bcdfghjkmnpqrtvwx', stem[-1]) THEN left(stem, -1)
        ELSE stem END AS form
    FROM (SELECT *, regexp_replace(form, '(ed|ing)$', '') AS stem FROM singular)
), respelled AS (
    SELECT word, regexp_replace(form, '([aeiouy].*)[yY]$', '\1i') AS form FROM uninflected
), double_suffixes(ending, replacement) AS (
    VALUES ('ational', 'ate'), ('tional', 'tion'), ('enci', 'ence'), ('anci', 'ance'), ('izer', 'ize'), ('abli', 'able'),
        ('alli', 'al'), ('entli', 'ent'), ('eli', 'e'), ('ousli', 'ous'), ('ization', 'ize'), ('ation', 'ate'),
        ('ator', 'ate'), ('alism', 'al'), ('iveness', 'ive'), ('fulness', 'ful'), ('ousness', 'ous'), ('aliti', 'al'),
        ('iviti', 'ive'), ('biliti', 'ble'), ('', '')
), simplified AS (
    SELECT word, arg_max(if(regexp_matches(stem, '[aeiouy][^aeiouy]'), stem || replacement, form), length(ending)) AS form
    FROM (SELECT *, left(form, length(form) - length(ending)) AS stem FROM respelled, double_suffixes)
    WHERE ends_with(form, ending) GROUP BY word
), single_suffixes(ending, replacement) AS (
    VALUES ('icate', 'ic'), ('ative', ''), ('alize', 'al'), ('iciti', 'ic'), ('ical', 'ic'), ('ful', ''), ('ness', ''), ('', '')
), shortened AS (
    SELECT word, arg_max(if(regexp_matches(stem, '[aeiouy][^aeiouy]'), stem || replacement, form), length(ending)) AS form
    FROM (SELECT *, left(form, length(form) - length(ending)) AS stem FROM simplified, single_suffixes)
    WHERE ends_with(form, ending) GROUP BY word
), stripped AS (
    SELECT word, if(regexp_matches(stem, '([aeiouy][^aeiouy].*){2}'), stem, form) AS form
    FROM (
        SELECT *, regexp_replace(
            form, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1'
        ) AS stem
        FROM shortened
    )
), without_e AS (
    SELECT word, if(
        regexp_matches(form, '^[^aeiouy]+[aeiouy][^aeiouywxY]e$'), form, regexp_replace(form, '([aeiouy][^aeiouy].*)e$', '\1')
    ) AS form
    FROM stripped
), stems AS (
    SELECT word,
        replace(if(ends_with(form, 'll') AND regexp_matches(form, '([aeiouy][^aeiouy].*){2}'), left(form, -1), form), 'Y', 'y') AS stem
    FROM without_e
), texts AS (
    SELECT dialogue_id, string_agg(coalesce(stem, word), ' ' ORDER BY place) AS clean_text
    FROM running LEFT JOIN stems USING (word) GROUP BY dialogue_id
)
SELECT dialogue_id, data_split, coalesce(clean_text, '') AS clean_text,
    regexp_extract_all(coalesce(genres, ''), '''([^'']*)''', 1) AS genre_list
FROM dialogues LEFT JOIN texts USING (dialogue_id)
