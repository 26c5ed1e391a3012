WITH steps AS (SELECT DISTINCT ON (episode_id, step_no) * FROM transitions), episodes AS (
    SELECT run_id, episode_id, count(*) AS n_steps, coalesce(sum(reward) FILTER (isfinite(reward)), 0) AS episode_return
    FROM steps GROUP BY ALL
)
SELECT run_id, count(*) AS n_episodes, sum(n_steps)::BIGINT AS n_steps, avg(episode_return) AS mean_return,
    stddev_pop(episode_return) AS std_return
FROM episodes GROUP BY run_id
