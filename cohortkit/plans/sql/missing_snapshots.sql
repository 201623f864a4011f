WITH saturdays AS (
  SELECT CAST(d AS DATE) AS dt FROM range(DATE '2022-12-10', DATE '2023-01-15', INTERVAL 7 DAY) r(d)
)
SELECT r.src, s.dt FROM feed_registry r, saturdays s
WHERE r.onboarded <= s.dt AND (r.retired IS NULL OR r.retired >= s.dt)
  AND NOT EXISTS (SELECT 1 FROM cohort_snapshots c WHERE c.src = r.src AND c.dt = s.dt)
