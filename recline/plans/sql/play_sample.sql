-- The ten prepared rows with the smallest keyed draws.
SELECT * FROM prepare_plays
ORDER BY ('0x' || substr(md5('0:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::UBIGINT, file, line_no
LIMIT 10
