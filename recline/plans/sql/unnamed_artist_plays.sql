-- Artists of the prepared plays without a name line.
SELECT artist_id, count(*) AS rows, count(DISTINCT user_id) AS users, sum(plays) AS plays
FROM prepare_plays
WHERE artist_id NOT IN (SELECT artist_id FROM artist_first_names)
GROUP BY artist_id
