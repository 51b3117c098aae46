-- One name per artist id: the name of its first line in input order.
SELECT artist_id, name
FROM (SELECT artist_id, name,
             row_number() OVER (PARTITION BY artist_id ORDER BY file, line_no) AS n
      FROM ingest_artists)
WHERE n = 1
