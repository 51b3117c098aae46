-- Per user with usable vectors in both 'baseline' and 'trial_rank5': overlap and
-- Jaccard index of the two models' top-10 artists (ties by lower artist id).
WITH usable AS (
    SELECT 'u' AS side, model, CAST(id AS INTEGER) AS id, CAST(features AS DOUBLE[]) AS v FROM user_factors
    WHERE len(list_filter(features, lambda x: isnan(x))) = 0
    UNION ALL
    SELECT 'a', model, CAST(id AS INTEGER), CAST(features AS DOUBLE[]) FROM artist_factors
    WHERE len(list_filter(features, lambda x: isnan(x))) = 0
), common AS (
    SELECT id FROM usable WHERE side = 'u' AND model = 'baseline'
    INTERSECT
    SELECT id FROM usable WHERE side = 'u' AND model = 'trial_rank5'
), scored AS (
    SELECT u.model, u.id AS user_id, a.id AS artist_id, list_dot_product(u.v, a.v) AS score
    FROM usable u JOIN usable a ON u.model = a.model AND a.side = 'a'
    WHERE u.side = 'u' AND u.model IN ('baseline', 'trial_rank5') AND u.id IN (SELECT id FROM common)
), top AS (
    SELECT model, user_id, artist_id
    FROM (SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY score DESC, artist_id) AS r
          FROM scored)
    WHERE r <= 10
), sizes AS (
    SELECT user_id,
           count(*) FILTER (WHERE model = 'baseline') AS first_n,
           count(*) FILTER (WHERE model = 'trial_rank5') AS second_n
    FROM top GROUP BY user_id
), shared AS (
    SELECT a.user_id, count(*) AS overlap
    FROM top a JOIN top b ON a.user_id = b.user_id AND a.artist_id = b.artist_id
    WHERE a.model = 'baseline' AND b.model = 'trial_rank5'
    GROUP BY a.user_id
)
SELECT s.user_id, s.first_n, s.second_n, coalesce(h.overlap, 0) AS overlap,
       coalesce(h.overlap, 0) / (s.first_n + s.second_n - coalesce(h.overlap, 0)) AS jaccard
FROM sizes s LEFT JOIN shared h ON s.user_id = h.user_id
