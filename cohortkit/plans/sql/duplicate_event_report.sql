WITH totals AS (
  SELECT src, dt, count(*) AS rows, count(DISTINCT event_id) AS event_ids FROM feed_events GROUP BY src, dt
), distinct_rows AS (
  SELECT src, dt, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM feed_events) GROUP BY src, dt
)
SELECT t.src, t.dt, t.rows, d.distinct_rows, t.rows - d.distinct_rows AS extra_copies, t.event_ids
FROM totals t JOIN distinct_rows d ON t.src = d.src AND t.dt = d.dt
