WITH sentences AS (
    SELECT pair_id, data_split, side, regexp_extract_all(lower(coalesce(text, '')),
        '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\x09-\x0D\x{85}]+') AS tokens
    FROM (SELECT pair_id, data_split, unnest(['src', 'trg']) AS side, unnest([src, trg]) AS text FROM sentence_pairs)
), words AS (
    SELECT pair_id, data_split, side, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM sentences
), vocabulary AS (
    SELECT side, (3 + row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, token))::INT AS token_id,
        token, count(*) AS occurrences
    FROM words WHERE data_split = 'train' GROUP BY side, token HAVING count(*) >= 3
), known AS (
    SELECT pair_id, side, list(coalesce(token_id, 0) ORDER BY place) AS ids
    FROM words LEFT JOIN vocabulary USING (side, token) GROUP BY ALL
), encoded AS (
    SELECT pair_id, data_split, side, [2] || coalesce(ids, []) || [3] AS ids
    FROM sentences LEFT JOIN known USING (pair_id, side)
), batched AS (
    SELECT *, (row_number() OVER (PARTITION BY data_split ORDER BY len(ids), pair_id) - 1) // 128 AS batch_no
    FROM encoded WHERE side = 'src'
)
SELECT pair_id, data_split, batch_no,
    list_resize(ids, max(len(ids)) OVER (PARTITION BY data_split, batch_no), 1) AS padded_ids
FROM batched
