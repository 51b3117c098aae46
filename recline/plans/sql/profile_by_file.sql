-- Profile of the nine scores per block file.
WITH cells AS (
    SELECT r.file, g.p - 1 AS position,
           CASE WHEN isnan(r.scores[g.p]) THEN NULL ELSE r.scores[g.p] END AS x
    FROM ingest_linkage r, range(1, 10) AS g(p)
)
SELECT file, CAST(position AS INTEGER) AS position, count(x) AS count, count(*) - count(x) AS missing,
       sum(x) / nullif(count(x), 0) AS mean, coalesce(sum(x), 0) AS sum,
       coalesce(sum(x * x), 0) AS sum_squares, min(x) AS min, max(x) AS max
FROM cells
GROUP BY file, position
