-- Per user of the prepared plays: the model's top ten minus the five most played, best five kept.
WITH pool AS (
    SELECT * FROM recommend_top_n WHERE user_id IN (SELECT user_id FROM prepare_plays)
), kept AS (
    SELECT p.* FROM pool p
    WHERE NOT EXISTS (SELECT 1 FROM top_played t WHERE t.user_id = p.user_id AND t.artist_id = p.artist_id)
)
SELECT user_id, CAST(r AS INTEGER) AS rank, artist_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS r FROM kept)
WHERE r <= 5
