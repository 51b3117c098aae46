-- Per user: rows, distinct artists, total plays, plays of the top artist, share of all rows.
WITH pairs AS (
    SELECT user_id, artist_id, count(*) AS rows, sum(plays) AS plays
    FROM prepare_plays GROUP BY user_id, artist_id
)
SELECT user_id, sum(rows) AS rows, count(*) AS artists, sum(plays) AS plays,
       max(plays) AS top_artist_plays,
       sum(rows) / (SELECT count(*) FROM prepare_plays) AS row_share
FROM pairs GROUP BY user_id
