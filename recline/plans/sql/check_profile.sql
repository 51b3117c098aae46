-- Present plus missing against the number of records, per position.
SELECT p.position, p.count, p.missing, r.records, p.count + p.missing = r.records AS ok
FROM profile_scores p, (SELECT count(*) AS records FROM ingest_linkage) r
