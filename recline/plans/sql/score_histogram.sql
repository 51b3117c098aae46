-- Present scores per position in ten equal-width buckets of [0, 1].
WITH cells AS (
    SELECT CAST(g.p - 1 AS INTEGER) AS position, r.scores[g.p] AS x
    FROM ingest_linkage r, range(1, 10) AS g(p)
    WHERE r.scores[g.p] IS NOT NULL AND NOT isnan(r.scores[g.p])
)
SELECT position, CAST(least(greatest(floor(x * 10), 0), 9) AS INTEGER) AS bucket,
       count(*) AS values, min(x) AS min, max(x) AS max
FROM cells
GROUP BY ALL
