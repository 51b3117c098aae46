-- Typed linkage records of lenient parsing: headers (lines containing id_1)
-- and malformed lines left out; '?' and NaN scores become NULL.
WITH split AS (
    SELECT file, line_no, regexp_replace(line, ',+$', '') AS body
    FROM linkage_lines
    WHERE NOT contains(line, 'id_1')
), fields AS (
    SELECT file, line_no, body, string_split(body, ',') AS f FROM split
)
SELECT file, line_no,
       TRY_CAST(f[1] AS INTEGER) AS id1,
       TRY_CAST(f[2] AS INTEGER) AS id2,
       list_transform(f[3:11], lambda x: CASE WHEN regexp_full_match(x, '\?|[+-]?NaN') THEN NULL
                                              ELSE TRY_CAST(x AS DOUBLE) END) AS scores,
       lower(f[12]) = 'true' AS matched
FROM fields
WHERE regexp_full_match(body, '[+-]?[0-9]+,[+-]?[0-9]+(?:,(?:\?|[+-]?NaN|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)){9},(?i:true|false)(?:,.*)?')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
