WITH seen AS (
  SELECT DISTINCT dt + CAST(6 - dayofweek(dt) AS INTEGER) AS week_end, did, src
  FROM feed_events WHERE did IS NOT NULL
), per_device AS (
  SELECT week_end, did, CAST(count(*) AS INTEGER) AS feeds FROM seen GROUP BY week_end, did
)
SELECT week_end AS dt, feeds, count(*) AS devices FROM per_device GROUP BY week_end, feeds
