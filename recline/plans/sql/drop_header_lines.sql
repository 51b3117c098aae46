-- Raw linkage lines without the ones containing the header marker.
SELECT file, line_no, line FROM linkage_lines WHERE NOT contains(line, 'id_1')
