SELECT src, count(*) AS rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM feed_events WHERE src NOT IN (SELECT src FROM feed_registry)
GROUP BY src
