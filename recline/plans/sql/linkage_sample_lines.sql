-- Raw lines whose keyed draw u(0, file:line_no) is below 0.000001.
SELECT file, line_no, line FROM linkage_lines
WHERE ('0x' || substr(md5('0:' || file || ':' || CAST(line_no AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.000001
