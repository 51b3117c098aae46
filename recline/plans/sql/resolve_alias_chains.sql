-- Every misspelt id followed to the end of its alias chain; a walk that would
-- visit an id twice is a cycle (final id and hops NULL).
WITH RECURSIVE edges AS (
    SELECT artist_id AS src, canonical_id AS dst FROM resolve_aliases WHERE artist_id <> canonical_id
), walk(start, cur, hops, visited, looped) AS (
    SELECT artist_id, artist_id, 0, [artist_id], false FROM resolve_aliases
    UNION ALL
    SELECT w.start, e.dst, w.hops + 1, list_append(w.visited, e.dst), list_contains(w.visited, e.dst)
    FROM walk w JOIN edges e ON e.src = w.cur
    WHERE NOT w.looped
), ends AS (
    SELECT start, arg_max(cur, hops) AS final, max(hops) AS hops, bool_or(looped) AS cyclic
    FROM walk GROUP BY start
)
SELECT start AS artist_id,
       CAST(CASE WHEN cyclic THEN NULL ELSE final END AS INTEGER) AS final_id,
       CAST(CASE WHEN cyclic THEN NULL ELSE hops END AS INTEGER) AS hops,
       cyclic
FROM ends
