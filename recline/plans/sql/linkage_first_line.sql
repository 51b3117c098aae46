-- The first raw linkage line in input order (file byte-wise, then line number).
SELECT file, line_no, line FROM linkage_lines ORDER BY file, line_no LIMIT 1
