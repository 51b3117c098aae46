-- Aliases whose target is itself aliased, with the next target.
SELECT a.artist_id, a.canonical_id, b.canonical_id AS next_id
FROM resolve_aliases a JOIN resolve_aliases b ON a.canonical_id = b.artist_id
WHERE a.artist_id <> a.canonical_id
