-- Number of raw linkage lines.
SELECT count(*) AS lines FROM linkage_lines
