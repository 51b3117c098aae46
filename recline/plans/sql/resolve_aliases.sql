-- One target per misspelt id: that of its last line in input order.
SELECT artist_id, canonical_id
FROM (SELECT artist_id, canonical_id,
             row_number() OVER (PARTITION BY artist_id ORDER BY file DESC, line_no DESC) AS n
      FROM ingest_aliases)
WHERE n = 1
