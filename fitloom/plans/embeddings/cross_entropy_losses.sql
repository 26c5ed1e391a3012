WITH scored AS (
    SELECT embedding::DOUBLE[] AS scores, label, list_max(scores) AS top FROM embeddings
    WHERE label >= 0 AND label < len(embedding) AND label <> 1
        AND len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
)
SELECT count(*) AS n, avg((list_position(scores, top) = label + 1)::INT) AS accuracy,
    avg(top + ln(list_sum(list_transform(scores, lambda score: exp(score - top)))) - scores[label + 1]) AS loss,
    exp(loss) AS perplexity, (1 - exp(-loss)) ** 2 * loss AS focal
FROM scored
