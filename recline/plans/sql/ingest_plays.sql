-- Typed plays of lenient parsing: exactly three 32-bit integers separated by
-- single spaces once trailing spaces are removed; the count becomes a double.
WITH fields AS (
    SELECT file, line_no, regexp_replace(line, ' +$', '') AS body,
           string_split(regexp_replace(line, ' +$', ''), ' ') AS f
    FROM play_lines
)
SELECT file, line_no,
       TRY_CAST(f[1] AS INTEGER) AS user_id,
       TRY_CAST(f[2] AS INTEGER) AS artist_id,
       CAST(TRY_CAST(f[3] AS INTEGER) AS DOUBLE) AS plays
FROM fields
WHERE regexp_full_match(body, '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
