-- Relative residual |A x - b| / |b| of every user vector of 'baseline' (alpha 1, lambda 0.01),
-- with A = Y'Y + sum(alpha r y y') + lambda n I and b = sum((1 + alpha r) y) over the
-- user's prepared rows whose artist has a vector without NaN.
WITH y AS (
    SELECT CAST(id AS INTEGER) AS artist_id, CAST(features AS DOUBLE[]) AS y FROM artist_factors
    WHERE model = 'baseline' AND len(list_filter(features, lambda v: isnan(v))) = 0
), x AS (
    SELECT CAST(id AS INTEGER) AS user_id, CAST(features AS DOUBLE[]) AS x FROM user_factors
    WHERE model = 'baseline' AND len(list_filter(features, lambda v: isnan(v))) = 0
), idx AS (
    SELECT DISTINCT unnest(generate_series(1, len(y))) AS i FROM y
), gram AS (
    SELECT a.i, b.i AS j, sum(y.y[a.i] * y.y[b.i]) AS g FROM y, idx a, idx b GROUP BY a.i, b.i
), pairs AS (
    SELECT p.user_id, p.artist_id, count(*) AS n, sum(p.plays) AS r
    FROM prepare_plays p
    WHERE p.user_id IN (SELECT user_id FROM x)
    GROUP BY p.user_id, p.artist_id
), rows AS (
    SELECT q.user_id, q.n, q.r, y.y FROM pairs q JOIN y ON q.artist_id = y.artist_id
), m AS (
    SELECT r.user_id, a.i, b.i AS j, sum(r.r * r.y[a.i] * r.y[b.i]) AS m
    FROM rows r, idx a, idx b GROUP BY r.user_id, a.i, b.i
), bv AS (
    SELECT r.user_id, a.i, sum((r.n + r.r) * r.y[a.i]) AS b FROM rows r, idx a GROUP BY r.user_id, a.i
), counts AS (
    SELECT user_id, sum(n) AS n FROM rows GROUP BY user_id
), ax AS (
    SELECT m.user_id, m.i,
           sum((g.g + m.m + CASE WHEN m.i = m.j THEN 0.01 * c.n ELSE 0 END) * x.x[m.j]) AS ax
    FROM m JOIN gram g ON g.i = m.i AND g.j = m.j
           JOIN counts c ON c.user_id = m.user_id
           JOIN x ON x.user_id = m.user_id
    GROUP BY m.user_id, m.i
)
SELECT ax.user_id, CAST(c.n AS BIGINT) AS rows,
       sqrt(sum((ax.ax - bv.b) * (ax.ax - bv.b))) / sqrt(sum(bv.b * bv.b)) AS residual
FROM ax JOIN bv ON bv.user_id = ax.user_id AND bv.i = ax.i
        JOIN counts c ON c.user_id = ax.user_id
GROUP BY ax.user_id, c.n
