WITH sentences AS (
    SELECT regexp_extract_all(lower(trg), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\x09-\x0D\x{85}]+') AS tokens FROM sentence_pairs
), pairs AS (
    SELECT token, next_token, count(*) AS pair_count
    FROM (SELECT unnest(tokens) AS token, unnest(tokens[2:] || tokens[1:1]) AS next_token FROM sentences) GROUP BY ALL
)
SELECT *, sum(pair_count) OVER (PARTITION BY token)::BIGINT AS token_count FROM pairs
QUALIFY row_number() OVER (PARTITION BY token ORDER BY pair_count DESC, next_token) = 1
