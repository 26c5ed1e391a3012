WITH steps AS (SELECT DISTINCT ON (episode_id, step_no) * FROM transitions), scores AS (
    SELECT critic_value AS threshold, count(*) FILTER (reward > 0) AS positives, count(*) FILTER (reward <= 0) AS negatives
    FROM steps WHERE isfinite(reward) AND isfinite(critic_value) GROUP BY ALL
), points AS (
    SELECT row_number() OVER down AS point_no, threshold,
        sum(positives) OVER down / nullif(sum(positives) OVER (), 0) AS tpr,
        sum(negatives) OVER down / nullif(sum(negatives) OVER (), 0) AS fpr
    FROM scores WINDOW down AS (ORDER BY threshold DESC)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS area
    FROM points WINDOW along AS (ORDER BY point_no)
)
SELECT point_no, threshold, tpr, fpr, sum(area) OVER () AS auc FROM strips
