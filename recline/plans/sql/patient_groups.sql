-- Every record id with the lowest id that matched pairs lead to, and the size of that group.
WITH RECURSIVE links AS (
    SELECT DISTINCT id1 AS a, id2 AS b FROM ingest_linkage WHERE matched
    UNION SELECT id2, id1 FROM ingest_linkage WHERE matched
), reached(patient_id, other) AS (
    SELECT id1, id1 FROM ingest_linkage UNION SELECT id2, id2 FROM ingest_linkage
    UNION SELECT r.patient_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT patient_id, min(other) AS group_id, count(*) AS size FROM reached GROUP BY patient_id
