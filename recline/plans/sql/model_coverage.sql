-- Users, artists and rows of the prepared plays covered by each complete model.
WITH models AS (
    SELECT DISTINCT model FROM user_factors WHERE model IN (SELECT model FROM artist_factors)
), uok AS (
    SELECT DISTINCT model, CAST(id AS INTEGER) AS user_id FROM user_factors
    WHERE len(list_filter(features, lambda x: isnan(x))) = 0
), aok AS (
    SELECT DISTINCT model, CAST(id AS INTEGER) AS artist_id FROM artist_factors
    WHERE len(list_filter(features, lambda x: isnan(x))) = 0
)
SELECT m.model,
       (SELECT count(DISTINCT user_id) FROM prepare_plays) AS users,
       (SELECT count(DISTINCT p.user_id) FROM prepare_plays p JOIN uok u ON p.user_id = u.user_id
         WHERE u.model = m.model) AS covered_users,
       (SELECT count(DISTINCT artist_id) FROM prepare_plays) AS artists,
       (SELECT count(DISTINCT p.artist_id) FROM prepare_plays p JOIN aok a ON p.artist_id = a.artist_id
         WHERE a.model = m.model) AS covered_artists,
       (SELECT count(*) FROM prepare_plays) AS rows,
       (SELECT count(*) FROM prepare_plays p
          JOIN uok u ON p.user_id = u.user_id AND u.model = m.model
          JOIN aok a ON p.artist_id = a.artist_id AND a.model = m.model) AS covered_rows
FROM models m
WHERE m.model IN (SELECT model FROM artist_factors)
