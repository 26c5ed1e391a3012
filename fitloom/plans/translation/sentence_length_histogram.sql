WITH sentences AS (
    SELECT pair_id, data_split, side, regexp_extract_all(lower(coalesce(text, '')),
        '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\x09-\x0D\x{85}]+') AS tokens
    FROM (SELECT pair_id, data_split, unnest(['src', 'trg']) AS side, unnest([src, trg]) AS text FROM sentence_pairs)
), ranges AS (
    SELECT data_split, side, CASE WHEN min(len(tokens)) = max(len(tokens)) THEN 0.5 ELSE 0 END AS margin,
        min(len(tokens)) - margin AS low, max(len(tokens)) + margin AS high
    FROM sentences GROUP BY data_split, side
), bins AS (
    SELECT *, 20 * low + bin_no * (high - low) AS lower, lower + high - low AS upper
    FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM ranges)
)
SELECT data_split, side, bin_no, lower::DOUBLE / 20 AS bin_from, upper::DOUBLE / 20 AS bin_to,
    count(*) FILTER (20 * len(tokens) >= lower AND (20 * len(tokens) < upper OR bin_no = 19)) AS n
FROM bins JOIN sentences USING (data_split, side) GROUP BY data_split, side, bin_no, lower, upper
