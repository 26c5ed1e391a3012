WITH decided AS (
    SELECT *, coalesce(epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER sender >= 100000, true) AS accepted
    FROM (SELECT DISTINCT * FROM bot_updates)
    WINDOW sender AS (PARTITION BY user_id, handler_name ORDER BY sent_at, update_id)
), bursts AS (
    SELECT *, sum(accepted::INT) OVER (PARTITION BY user_id, handler_name ORDER BY sent_at, update_id) AS burst FROM decided
)
SELECT update_id, user_id, handler_name, accepted,
    row_number() OVER (PARTITION BY user_id, handler_name, burst ORDER BY sent_at, update_id)::INT AS exceeded,
    NOT accepted AND exceeded <= 2 AS warned
FROM bursts
