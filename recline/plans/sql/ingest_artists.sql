-- Typed artists: split at the first tab, a 32-bit integer id before it, the
-- rest trimmed of characters up to U+0020 at both ends as the name.
WITH parts AS (
    SELECT file, line_no, line, strpos(line, chr(9)) AS tab FROM artist_lines
)
SELECT file, line_no,
       TRY_CAST(substr(line, 1, tab - 1) AS INTEGER) AS artist_id,
       regexp_replace(substr(line, tab + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
FROM parts
WHERE tab > 0
  AND regexp_full_match(substr(line, 1, tab - 1), '[+-]?[0-9]+')
  AND TRY_CAST(substr(line, 1, tab - 1) AS INTEGER) IS NOT NULL
