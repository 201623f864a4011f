WITH points AS (
  SELECT did, CAST(('0x' || substr(md5('42:' || did), 1, 8)) AS BIGINT) AS h FROM (SELECT DISTINCT did FROM feed_events WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL)
), candidates AS (
  SELECT k, floor(CAST(k AS DOUBLE) / 10000 * 4294967296) AS t FROM range(0, 10001) r(k)
), sizes AS (
  SELECT c.k, count(p.did) AS n FROM candidates c LEFT JOIN points p ON p.h < c.t GROUP BY c.k
), best AS (
  SELECT min(k) AS k FROM sizes WHERE n >= 200
)
SELECT
  CASE WHEN (SELECT k FROM best) IS NULL THEN 1.0 ELSE CAST((SELECT k FROM best) AS DOUBLE) / 10000 END AS fraction,
  CASE WHEN (SELECT k FROM best) IS NULL THEN (SELECT count(*) FROM points)
       ELSE (SELECT n FROM sizes WHERE k = (SELECT k FROM best)) END AS cohort_size
