WITH steps AS (SELECT DISTINCT ON (episode_id, step_no) * FROM transitions), episodes AS (
    SELECT run_id, episode_id, count(*) AS n_steps, coalesce(sum(reward) FILTER (isfinite(reward)), 0) AS episode_return
    FROM steps GROUP BY ALL
)
SELECT run_id, episode_id, row_number() OVER run AS episode_no, episode_return,
    avg(episode_return) OVER run AS running_mean,
    CASE WHEN episode_no % 20 = 0 THEN avg(episode_return) OVER (run ROWS 19 PRECEDING) END AS block_mean
FROM episodes WINDOW run AS (PARTITION BY run_id ORDER BY episode_id)
