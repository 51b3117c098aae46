-- Parsed plays with aliased artist ids replaced by their target, one hop.
SELECT p.file, p.line_no, p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, p.plays
FROM ingest_plays p LEFT JOIN resolve_aliases a ON p.artist_id = a.artist_id
