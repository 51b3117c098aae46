-- Number of parsed linkage records.
SELECT count(*) AS records FROM ingest_linkage
