WITH ids AS (
  SELECT DISTINCT src, dt, did FROM cohort_snapshots WHERE did IS NOT NULL
), dates AS (
  SELECT DISTINCT src, dt FROM cohort_snapshots
), pairs AS (
  SELECT src, lag(dt) OVER (PARTITION BY src ORDER BY dt) AS prev_dt, dt FROM dates
), sizes AS (
  SELECT src, dt, count(*) AS n FROM ids GROUP BY src, dt
), counted AS (
  SELECT p.src, p.prev_dt, p.dt,
    coalesce(a.n, 0) AS prev_ids, coalesce(b.n, 0) AS ids,
    (SELECT count(*) FROM ids x JOIN ids y ON x.src = y.src AND x.did = y.did
     WHERE x.src = p.src AND x.dt = p.prev_dt AND y.dt = p.dt) AS common
  FROM pairs p
  LEFT JOIN sizes a ON a.src = p.src AND a.dt = p.prev_dt
  LEFT JOIN sizes b ON b.src = p.src AND b.dt = p.dt
  WHERE p.prev_dt IS NOT NULL
)
SELECT *, CASE WHEN prev_ids + ids - common > 0 THEN common / (prev_ids + ids - common) END AS jaccard
FROM counted
