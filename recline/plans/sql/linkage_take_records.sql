-- The first ten parsed records in input order.
SELECT * FROM ingest_linkage ORDER BY file, line_no LIMIT 10
