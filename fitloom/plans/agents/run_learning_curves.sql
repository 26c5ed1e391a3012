WITH steps AS (SELECT DISTINCT ON (episode_id, step_no) * FROM transitions), episodes AS (
    SELECT run_id, epoch_no, phase, episode_id, sum(reward) AS total, count(*) AS n
    FROM steps WHERE isfinite(reward) AND phase IN ('train', 'val') GROUP BY ALL
), curves AS (
    SELECT run_id, epoch_no,
        avg(total / n) FILTER (phase = 'train') AS train_mean,
        avg(total / n) FILTER (phase = 'val') AS val_mean,
        sum(total) FILTER (phase = 'train') / sum(n) FILTER (phase = 'train') AS train_weighted,
        sum(total) FILTER (phase = 'val') / sum(n) FILTER (phase = 'val') AS val_weighted
    FROM episodes GROUP BY ALL
), flagged AS (
    SELECT *, coalesce(round(val_mean, 9) > coalesce(max(round(val_mean, 9)) OVER earlier, '-inf'), false) AS improved
    FROM curves WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, improved AND epoch_no = max(epoch_no) FILTER (improved) OVER (PARTITION BY run_id) AS is_best FROM flagged
