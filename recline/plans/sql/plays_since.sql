-- Lenient plays of files modified after 1970-01-01 00:00 UTC.
SELECT p.* FROM ingest_plays p
WHERE p.file IN (SELECT file FROM play_lines WHERE modified_at > TIMESTAMPTZ '1970-01-01 00:00:00+00')
