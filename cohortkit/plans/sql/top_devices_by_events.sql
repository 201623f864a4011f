WITH counts AS (
  SELECT did, count(*) AS rows FROM feed_events WHERE did IS NOT NULL GROUP BY did
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, did) AS INTEGER) AS rank, did, rows,
  rows / (SELECT count(*) FROM feed_events) AS share
FROM counts ORDER BY rows DESC, did LIMIT 10
