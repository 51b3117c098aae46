-- Prepared plays as 'user artist count' lines.
SELECT file, line_no,
       concat_ws(' ', CAST(user_id AS VARCHAR), CAST(artist_id AS VARCHAR),
                 CAST(CAST(plays AS BIGINT) AS VARCHAR)) AS line
FROM prepare_plays
