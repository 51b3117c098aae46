-- Each user's five prepared rows with most plays, ties by lower artist id.
SELECT user_id, CAST(r AS INTEGER) AS rank, artist_id, plays
FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                                   ORDER BY plays DESC, artist_id, file, line_no) AS r
      FROM prepare_plays)
WHERE r <= 5
