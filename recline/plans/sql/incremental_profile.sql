-- The archived profiles plus the profile of the current blocks, merged per position.
WITH every AS (
    SELECT position, count, missing, sum, sum_squares, min, max FROM score_profiles
    UNION ALL
    SELECT position, count, missing, sum, sum_squares, min, max FROM profile_scores
)
SELECT position, CAST(sum(count) AS BIGINT) AS count, CAST(sum(missing) AS BIGINT) AS missing,
       sum(sum) / nullif(sum(count), 0) AS mean, sum(sum) AS sum, sum(sum_squares) AS sum_squares,
       min(min) AS min, max(max) AS max
FROM every
GROUP BY position
