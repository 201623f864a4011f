SELECT src, dt, count(*) AS rows,
  count(*) FILTER (WHERE did IS NULL) AS null_ids,
  count(DISTINCT did) AS devices
FROM feed_events GROUP BY src, dt
