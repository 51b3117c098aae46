-- Lines, kept, skipped and malformed per source and file.
WITH lines AS (
    SELECT 'linkage' AS source, file, count(*) AS lines,
           count(*) FILTER (WHERE contains(line, 'id_1')) AS skipped
    FROM linkage_lines GROUP BY file
    UNION ALL
    SELECT 'plays', file, count(*), 0 FROM play_lines GROUP BY file
    UNION ALL
    SELECT 'artists', file, count(*), NULL FROM artist_lines GROUP BY file
    UNION ALL
    SELECT 'aliases', file, count(*),
           count(*) FILTER (WHERE string_split(regexp_replace(line, '\t+$', ''), chr(9))[1] = '')
    FROM alias_lines GROUP BY file
), kept AS (
    SELECT 'linkage' AS source, file, count(*) AS kept FROM ingest_linkage GROUP BY file
    UNION ALL SELECT 'plays', file, count(*) FROM ingest_plays GROUP BY file
    UNION ALL SELECT 'artists', file, count(*) FROM ingest_artists GROUP BY file
    UNION ALL SELECT 'aliases', file, count(*) FROM ingest_aliases GROUP BY file
)
SELECT l.source, l.file, l.lines, coalesce(k.kept, 0) AS kept,
       coalesce(l.skipped, l.lines - coalesce(k.kept, 0)) AS skipped,
       l.lines - coalesce(k.kept, 0) - coalesce(l.skipped, l.lines - coalesce(k.kept, 0)) AS malformed
FROM lines l LEFT JOIN kept k ON l.source = k.source AND l.file = k.file
