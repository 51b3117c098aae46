-- Rows, rank and NaN rows of both sides of the model 'baseline'.
WITH sides AS (
    SELECT 'user' AS side, features FROM user_factors WHERE model = 'baseline'
    UNION ALL
    SELECT 'artist', features FROM artist_factors WHERE model = 'baseline'
)
SELECT 'baseline' AS model, side, count(*) AS rows, CAST(max(len(features)) AS INTEGER) AS rank,
       count(*) FILTER (WHERE len(list_filter(features, lambda x: isnan(x))) > 0) AS nan_rows
FROM sides
WHERE (SELECT count(*) FROM user_factors WHERE model = 'baseline') > 0
  AND (SELECT count(*) FROM artist_factors WHERE model = 'baseline') > 0
GROUP BY side
