WITH cohort AS (
  SELECT DISTINCT did FROM cohort_snapshots
  WHERE src = 'bidgrid' AND dt = DATE '2022-12-17' AND did IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS dt FROM range(DATE '2022-12-18', DATE '2023-01-01', INTERVAL 1 DAY) r(d)
), active AS (
  SELECT dt, count(DISTINCT did) AS active FROM feed_events
  WHERE src = 'bidgrid' AND did IN (SELECT did FROM cohort) GROUP BY dt
)
SELECT days.dt, (SELECT count(*) FROM cohort) AS cohort_size, coalesce(a.active, 0) AS active,
  CASE WHEN (SELECT count(*) FROM cohort) > 0
       THEN coalesce(a.active, 0) / (SELECT count(*) FROM cohort) END AS share
FROM days LEFT JOIN active a ON a.dt = days.dt
