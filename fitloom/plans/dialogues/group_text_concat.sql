SELECT movie_id, count(dialogue) AS n_texts, coalesce(string_agg(dialogue, ' ' ORDER BY dialogue_id), '') AS full_text
FROM dialogues GROUP BY movie_id
