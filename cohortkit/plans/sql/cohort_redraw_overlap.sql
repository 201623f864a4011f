WITH cohorts AS (
  SELECT DISTINCT did, 'panelkit' AS src, week_end AS dt, 'salted' AS method FROM (
    SELECT did, dt + CAST(6 - dayofweek(dt) AS INTEGER) AS week_end FROM feed_events
    WHERE src = 'panelkit' AND dt BETWEEN DATE '2022-12-04' AND DATE '2023-01-14' AND did IS NOT NULL
  ) WHERE CAST(('0x' || substr(md5('42:panelkit:' || strftime(week_end, '%Y-%m-%d') || ':' || did), 1, 8)) AS BIGINT) < 858993459
  UNION ALL
  SELECT DISTINCT did, 'panelkit' AS src, week_end AS dt, 'stable' AS method FROM (
    SELECT did, dt + CAST(6 - dayofweek(dt) AS INTEGER) AS week_end FROM feed_events
    WHERE src = 'panelkit' AND dt BETWEEN DATE '2022-12-04' AND DATE '2023-01-14' AND did IS NOT NULL
  ) WHERE CAST(('0x' || substr(md5('42:' || did), 1, 8)) AS BIGINT) < 858993459
), dates AS (
  SELECT DISTINCT src, method, dt FROM cohorts
), pairs AS (
  SELECT src, method, lag(dt) OVER (PARTITION BY src, method ORDER BY dt) AS prev_dt, dt FROM dates
), sizes AS (
  SELECT src, method, dt, count(*) AS n FROM cohorts GROUP BY src, method, dt
), counted AS (
  SELECT p.src, p.method, p.prev_dt, p.dt,
    coalesce(a.n, 0) AS prev_ids, coalesce(b.n, 0) AS ids,
    (SELECT count(*) FROM cohorts x JOIN cohorts y ON x.did = y.did AND x.method = y.method AND x.src = y.src
     WHERE x.method = p.method AND x.src = p.src AND x.dt = p.prev_dt AND y.dt = p.dt) AS common
  FROM pairs p
  LEFT JOIN sizes a ON a.src = p.src AND a.method = p.method AND a.dt = p.prev_dt
  LEFT JOIN sizes b ON b.src = p.src AND b.method = p.method AND b.dt = p.dt
  WHERE p.prev_dt IS NOT NULL
)
SELECT *, CASE WHEN prev_ids + ids - common > 0 THEN common / (prev_ids + ids - common) END AS jaccard
FROM counted
