WITH counts AS (
    SELECT doc_id, token, count(*) AS term_count
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text),
            '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\x09-\x0D\x{85}]+')) AS token
        FROM documents)
    GROUP BY ALL
), vocabulary AS (
    SELECT token, (row_number() OVER (ORDER BY sum(term_count) DESC, token) - 1)::INT AS term_id
    FROM counts SEMI JOIN labels USING (doc_id) GROUP BY token QUALIFY term_id < 10000
)
SELECT doc_id, term_id, token, term_count FROM counts JOIN vocabulary USING (token)
