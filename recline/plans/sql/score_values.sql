-- Present values of score position 0.
SELECT file, line_no, scores[1] AS value FROM ingest_linkage
WHERE scores[1] IS NOT NULL AND NOT isnan(scores[1])
