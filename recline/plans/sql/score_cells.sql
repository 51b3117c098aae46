-- One row per record and score position, NULL for missing.
SELECT r.file, r.line_no, CAST(g.p - 1 AS INTEGER) AS position,
       CASE WHEN isnan(r.scores[g.p]) THEN NULL ELSE r.scores[g.p] END AS value
FROM ingest_linkage r, range(1, 10) AS g(p)
