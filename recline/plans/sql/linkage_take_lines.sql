-- The first ten raw lines in input order.
SELECT file, line_no, line FROM linkage_lines ORDER BY file, line_no LIMIT 10
