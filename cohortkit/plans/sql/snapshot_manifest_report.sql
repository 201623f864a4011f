WITH live AS (
  SELECT src, default_fraction FROM feed_registry
  WHERE retired IS NULL OR retired >= DATE '2022-12-17'
), drawn AS (
  SELECT DISTINCT e.src, e.did FROM feed_events e JOIN live l ON e.src = l.src
  WHERE e.dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND e.did IS NOT NULL
    AND CAST(('0x' || substr(md5('42:' || e.src || ':2022-12-17:' || e.did), 1, 8)) AS BIGINT)
        < floor(l.default_fraction * 4294967296)
)
SELECT l.src, DATE '2022-12-17' AS dt, DATE '2022-12-11' AS window_start, l.default_fraction AS fraction,
  CAST(42 AS BIGINT) AS seed, l.src || ':2022-12-17' AS salt, 'hash' AS method,
  (SELECT count(*) FROM drawn d WHERE d.src = l.src) AS ids
FROM live l
