WITH stored AS (
  SELECT DISTINCT src, dt, did FROM cohort_snapshots WHERE did IS NOT NULL
), holding AS (
  SELECT DISTINCT src, dt FROM stored WHERE did = '00000000-0000-0000-0000-000000000000'
), matched AS (
  SELECT h.src, h.dt, e.did
  FROM holding h
  JOIN feed_events e ON e.src = h.src AND e.dt BETWEEN h.dt + 1 AND h.dt + 7
  WHERE EXISTS (SELECT 1 FROM stored s WHERE s.src = h.src AND s.dt = h.dt AND s.did = e.did)
)
SELECT src, dt, count(*) AS records,
  count(*) FILTER (WHERE did = '00000000-0000-0000-0000-000000000000') AS placeholder_records,
  count(*) FILTER (WHERE did = '00000000-0000-0000-0000-000000000000') / count(*) AS placeholder_share
FROM matched GROUP BY src, dt
