WITH sentences AS (
    SELECT pair_id, data_split, unnest([1, 2, 3, 4]) AS n,
        list_filter(model_tokens[1:list_position(model_tokens || ['<eos>'], '<eos>') - 1],
            lambda token: token NOT IN ('<sos>', '<unk>', '<pad>')) AS hypothesis,
        regexp_extract_all(lower(coalesce(trg, '')), '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\x09-\x0D\x{85}]+') AS truth
    FROM sentence_pairs WHERE model_tokens IS NOT NULL
), grams AS (
    SELECT data_split, n, len(hypothesis) AS hyp_tokens, len(truth) AS ref_tokens,
        list_transform(range(len(hypothesis) - n + 1), lambda i: hypothesis[i + 1:i + n]) AS proposed,
        list_transform(range(len(truth) - n + 1), lambda i: truth[i + 1:i + n]) AS expected
    FROM sentences
), orders AS (
    SELECT data_split, n, sum(hyp_tokens)::BIGINT AS hyp_tokens, sum(ref_tokens)::BIGINT AS ref_tokens,
        sum(len(proposed))::BIGINT AS total,
        coalesce(sum(list_sum(list_transform(list_distinct(proposed), lambda gram: least(
            len(list_filter(proposed, lambda other: other = gram)),
            len(list_filter(expected, lambda other: other = gram)))))), 0)::BIGINT AS hits
    FROM grams GROUP BY data_split, n
)
SELECT data_split, hyp_tokens, ref_tokens, list(hits ORDER BY n) AS matches, list(total ORDER BY n) AS totals,
    CASE WHEN min(hits) = 0 THEN 0
        ELSE 100 * product(hits / total) ** 0.25 * exp(least(0, 1 - ref_tokens / hyp_tokens)) END AS bleu
FROM orders GROUP BY data_split, hyp_tokens, ref_tokens
