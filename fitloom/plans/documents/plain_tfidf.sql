WITH counts AS (
    SELECT doc_id, token, count(*) AS term_count
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text),
            '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\x09-\x0D\x{85}]+')) AS token
        FROM documents)
    GROUP BY ALL
), shares AS (
    SELECT doc_id, token, term_count / sum(term_count) OVER (PARTITION BY doc_id) AS share FROM counts
), known AS (
    SELECT token, ln((SELECT count(*) FROM documents SEMI JOIN labels USING (doc_id)) / count(*)) AS idf
    FROM counts SEMI JOIN labels USING (doc_id) GROUP BY token
)
SELECT doc_id, token, share * idf AS weight FROM shares JOIN known USING (token)
