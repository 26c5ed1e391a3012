WITH steps AS (
    SELECT DISTINCT ON (episode_id, step_no) * FROM transitions
    WHERE env = 'cards' AND isfinite(reward) AND len(state_vec) > 0 AND len(action_vec) > 0 AND len(next_state_vec) > 0
        AND len(list_filter(state_vec || action_vec || next_state_vec, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), q_table AS (
    SELECT state_vec, action_vec, avg(reward) AS q_value FROM steps GROUP BY ALL
), best AS (
    SELECT state_vec AS next_state_vec, max(q_value) AS best FROM q_table GROUP BY ALL
), targets AS (
    SELECT *, reward + 0.99 * coalesce(best.best, 0) AS unmasked_target,
        CASE WHEN done THEN reward ELSE unmasked_target END AS target
    FROM steps JOIN q_table USING (state_vec, action_vec) LEFT JOIN best USING (next_state_vec)
)
SELECT episode_id, step_no, q_value, target, unmasked_target, avg((target - q_value) ** 2) OVER () AS mse FROM targets
