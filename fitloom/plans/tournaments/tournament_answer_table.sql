WITH entries AS (
    SELECT * FROM (
        SELECT CASE date_start[1:4] WHEN '2019' THEN 'train' WHEN '2020' THEN 'test' END AS season, tourn_id,
            (generate_subscripts(teams, 1) - 1)::INT AS entry_no, unnest(teams) AS entry
        FROM tournaments)
    WHERE season IS NOT NULL AND entry.mask IS NOT NULL
), sizes AS (
    SELECT tourn_id, min(length(entry.mask)) AS size,
        sum(size) OVER (PARTITION BY season ORDER BY tourn_id) - size AS first_question
    FROM entries GROUP BY season, tourn_id
), players AS (
    SELECT season, tourn_id, entry_no, entry.team.id AS team_id, entry.mask AS mask,
        unnest(list_distinct(list_transform(entry.members, lambda member: member.player.id))) AS player_id
    FROM entries
), marks AS (
    SELECT *, unnest(range(size)) AS place FROM players JOIN sizes USING (tourn_id)
)
SELECT season, tourn_id, entry_no, team_id, player_id, (first_question + place)::BIGINT AS question_id,
    (mask[place + 1] = '1')::INT AS answer, (length(mask) - length(replace(mask, '1', '')))::INT AS total_answers
FROM marks WHERE mask[place + 1] IN ('0', '1') AND player_id IS NOT NULL
