WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2022-12-18', DATE '2023-01-15', INTERVAL 1 DAY) r(d)
), snapshot_days AS (
  SELECT DISTINCT dt FROM cohort_snapshots WHERE src = 'sdkmesh'
), day_map AS (
  SELECT day, (SELECT max(dt) FROM snapshot_days WHERE dt < day) AS snapshot_dt FROM days
)
SELECT e.*, m.snapshot_dt FROM feed_events e JOIN day_map m ON e.dt = m.day
WHERE e.src = 'sdkmesh'
  AND EXISTS (SELECT 1 FROM cohort_snapshots s
              WHERE s.src = 'sdkmesh' AND s.dt = m.snapshot_dt AND s.did = e.did)
