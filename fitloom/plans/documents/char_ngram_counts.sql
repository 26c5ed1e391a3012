WITH cleaned AS (
    SELECT doc_id, regexp_extract_all(coalesce(array_to_string(list_filter(
        regexp_split_to_array(lower(regexp_replace(text, '[[:punct:]]', '', 'g')), '[\p{Z}\x09-\x0D\x{85}]+'),
        lambda word: regexp_full_match(word, '[a-z]+')), ' '), ''), '.') AS letters
    FROM documents
), letters AS (
    SELECT doc_id, unnest(letters) AS letter, generate_subscripts(letters, 1) AS place FROM cleaned
), runs AS (
    SELECT concat(letter, lead(letter, 1) OVER text, lead(letter, 2) OVER text, lead(letter, 3) OVER text,
        lead(letter, 4) OVER text) AS run
    FROM letters WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT n::INT AS n, run[1:n] AS gram, count(*) AS occurrences
FROM (SELECT run, unnest(generate_series(1, length(run))) AS n FROM runs) GROUP BY ALL
