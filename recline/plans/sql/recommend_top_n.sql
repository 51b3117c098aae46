-- Each user's ten best artists of the model 'baseline' by dot product.
WITH u AS (
    SELECT CAST(id AS INTEGER) AS user_id, CAST(features AS DOUBLE[]) AS x FROM user_factors
    WHERE model = 'baseline' AND len(list_filter(features, lambda v: isnan(v))) = 0
), a AS (
    SELECT CAST(id AS INTEGER) AS artist_id, CAST(features AS DOUBLE[]) AS y FROM artist_factors
    WHERE model = 'baseline' AND len(list_filter(features, lambda v: isnan(v))) = 0
), scored AS (
    SELECT u.user_id, a.artist_id, list_dot_product(u.x, a.y) AS score FROM u, a
)
SELECT user_id, CAST(r AS INTEGER) AS rank, artist_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS r FROM scored)
WHERE r <= 10
