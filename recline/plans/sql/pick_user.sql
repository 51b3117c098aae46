-- The user of the prepared row with the smallest keyed draw u(0, file:line_no).
SELECT user_id FROM prepare_plays
ORDER BY ('0x' || substr(md5('0:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::UBIGINT, file, line_no
LIMIT 1
