SELECT src, dt, count(*) AS rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS DATE) < dt) AS late,
  count(*) FILTER (WHERE ts IS NULL) AS null_ts,
  count(*) FILTER (WHERE ts > received_at) AS ahead,
  CAST(max(date_diff('day', CAST(ts AS DATE), dt)) AS INTEGER) AS max_lag_days
FROM feed_events GROUP BY src, dt
