-- Artists recorded under several ids that no alias joins, with the most played id of each.
WITH artists AS (
    SELECT n.artist_id, n.name, coalesce(p.plays, 0.0) AS plays,
           regexp_replace(regexp_replace(lower(n.name), '\s+', ' ', 'g'), '^the ([^ ])', '\1') AS key
    FROM artist_first_names n
    LEFT JOIN (SELECT artist_id, sum(plays) AS plays FROM prepare_plays GROUP BY artist_id) p USING (artist_id)
    WHERE n.name <> ''
      AND n.artist_id NOT IN (SELECT artist_id FROM resolve_aliases WHERE artist_id <> canonical_id)
), ranked AS (
    SELECT *, first_value(artist_id) OVER best AS suggested_id, first_value(name) OVER best AS suggested_name
    FROM artists WINDOW best AS (PARTITION BY key ORDER BY plays DESC, artist_id)
)
SELECT artist_id, name, suggested_id, suggested_name, plays FROM ranked WHERE artist_id <> suggested_id
