-- Size of the play data before and after alias replacement.
SELECT (SELECT count(*) FROM play_lines) AS lines,
       (SELECT count(*) FROM prepare_plays) AS rows,
       (SELECT count(DISTINCT user_id) FROM prepare_plays) AS users,
       (SELECT count(DISTINCT artist_id) FROM ingest_plays) AS raw_artists,
       (SELECT count(DISTINCT artist_id) FROM prepare_plays) AS artists,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, artist_id FROM prepare_plays)) AS pairs,
       (SELECT sum(plays) FROM prepare_plays) AS total_plays
