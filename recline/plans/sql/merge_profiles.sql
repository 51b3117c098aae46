-- All archived batch profiles merged per position.
SELECT position, CAST(sum(count) AS BIGINT) AS count, CAST(sum(missing) AS BIGINT) AS missing,
       sum(sum) / nullif(sum(count), 0) AS mean, sum(sum) AS sum, sum(sum_squares) AS sum_squares,
       min(min) AS min, max(max) AS max
FROM score_profiles
GROUP BY position
