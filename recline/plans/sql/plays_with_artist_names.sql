-- Prepared plays with the first recorded name of their artist.
SELECT p.file, p.line_no, p.user_id, p.artist_id, p.plays, n.name
FROM prepare_plays p LEFT JOIN artist_first_names n ON p.artist_id = n.artist_id
