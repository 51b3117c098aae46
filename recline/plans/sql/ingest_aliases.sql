-- Typed aliases of lenient parsing: trailing empty fields dropped, lines with
-- an empty first field skipped, two 32-bit integers required, extra fields ignored.
WITH fields AS (
    SELECT file, line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM alias_lines
)
SELECT file, line_no,
       TRY_CAST(f[1] AS INTEGER) AS artist_id,
       TRY_CAST(f[2] AS INTEGER) AS canonical_id
FROM fields
WHERE f[1] <> '' AND len(f) >= 2
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
