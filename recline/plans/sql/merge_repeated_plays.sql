-- Repeated (user, artist) rows merged, plays summed.
SELECT user_id, artist_id, sum(plays) AS plays, count(*) AS rows
FROM prepare_plays GROUP BY user_id, artist_id
