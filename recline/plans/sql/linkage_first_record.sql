-- The first parsed record in input order.
SELECT * FROM ingest_linkage ORDER BY file, line_no LIMIT 1
