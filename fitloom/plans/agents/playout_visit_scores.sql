WITH steps AS (
    SELECT DISTINCT ON (episode_id, step_no) * FROM transitions WHERE env = 'board'
), endings AS (
    SELECT episode_id, step_no AS last_step, reward AS outcome FROM steps
    QUALIFY step_no = max(step_no) OVER (PARTITION BY episode_id) AND done AND isfinite(reward)
), moves AS (
    SELECT array_to_string(list_transform(state_vec, lambda x: floor(x)::BIGINT), ',') AS parent,
        array_to_string(list_transform(next_state_vec, lambda x: floor(x)::BIGINT), ',') AS child,
        CASE WHEN (last_step - step_no) % 2 = 0 THEN outcome ELSE 1 - outcome END AS earning
    FROM steps JOIN endings USING (episode_id)
    WHERE len(state_vec) = 9 AND len(next_state_vec) = 9
        AND len(list_filter(state_vec || next_state_vec, lambda x: isfinite(x))) = 18
), children AS (
    SELECT child, count(*) AS visits, avg(earning) AS mean_reward FROM moves GROUP BY child
), parents AS (
    SELECT parent, count(*) AS parent_visits FROM moves GROUP BY parent
)
SELECT parent, child, visits, parent_visits, mean_reward, mean_reward + sqrt(ln(parent_visits) / visits) AS explore_score,
    row_number() OVER (PARTITION BY parent ORDER BY round(mean_reward, 9) DESC, child) = 1 AS is_best,
    row_number() OVER (PARTITION BY parent ORDER BY round(explore_score, 9) DESC, child) = 1 AS is_next
FROM (SELECT DISTINCT parent, child FROM moves) JOIN children USING (child) JOIN parents USING (parent)
