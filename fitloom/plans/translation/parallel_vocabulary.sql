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
)
SELECT * FROM vocabulary
UNION ALL
SELECT side, unnest([0, 1, 2, 3]), unnest(['<unk>', '<pad>', '<sos>', '<eos>']), 0 FROM (VALUES ('src'), ('trg')) sides(side)
