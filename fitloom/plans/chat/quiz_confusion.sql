WITH messages AS (SELECT DISTINCT * FROM bot_updates WHERE true_label IS NOT NULL), answers AS (
    SELECT 'model' AS answerer, true_label, model_label AS predicted FROM messages WHERE handler_name = 'first_answer'
    UNION ALL
    SELECT split_part(handler_name, '_', 1), true_label, lower(message_text) FROM messages
    WHERE handler_name IN ('first_answer', 'second_answer')
), cells AS (
    SELECT answerer, true_label, predicted, count(*) AS n FROM answers GROUP BY ALL
)
SELECT *, sum(CASE WHEN predicted = true_label THEN n ELSE 0 END) OVER own / sum(n) OVER own AS accuracy
FROM cells WINDOW own AS (PARTITION BY answerer)
