-- Records occurring more than once verbatim, with copies and first occurrence.
WITH numbered AS (
    SELECT *, count(*) OVER w AS copies, row_number() OVER (w ORDER BY file, line_no) AS n
    FROM ingest_linkage
    WINDOW w AS (PARTITION BY id1, id2, scores, matched)
)
SELECT id1, id2, scores, matched, copies, file AS first_file, line_no AS first_line_no
FROM numbered WHERE n = 1 AND copies > 1
