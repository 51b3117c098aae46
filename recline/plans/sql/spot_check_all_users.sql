-- Five preferred and up to five predicted artists with names, for every user.
WITH rows AS (
    SELECT user_id, 'preferred' AS kind, rank, artist_id FROM top_played
    UNION ALL
    SELECT user_id, 'predicted', rank, artist_id FROM recommend_new
)
SELECT r.user_id, r.kind, r.rank, r.artist_id, n.name
FROM rows r LEFT JOIN artist_first_names n ON r.artist_id = n.artist_id
