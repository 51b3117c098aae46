-- The first recorded name of the id on the first artist line in input order.
SELECT artist_id, name FROM artist_first_names
WHERE artist_id = (SELECT artist_id FROM ingest_artists ORDER BY file, line_no LIMIT 1)
