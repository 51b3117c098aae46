-- Per preferred artist: listeners, rows, total plays and name.
SELECT t.artist_id, n.name, t.listeners, t.rows, t.plays
FROM (SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS rows, sum(plays) AS plays
      FROM prepare_plays GROUP BY artist_id) t
LEFT JOIN artist_first_names n ON t.artist_id = n.artist_id
