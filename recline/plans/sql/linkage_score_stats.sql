-- Count, mean, population standard deviation, max and min of score position 0.
WITH v AS (
    SELECT CASE WHEN isnan(scores[1]) THEN NULL ELSE scores[1] END AS x FROM ingest_linkage
)
SELECT 0 AS position, count(x) AS count, avg(x) AS mean, stddev_pop(x) AS stdev,
       max(x) AS max, min(x) AS min
FROM v
