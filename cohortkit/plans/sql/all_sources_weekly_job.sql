SELECT DISTINCT e.did, e.src, DATE '2022-12-17' AS dt
FROM feed_events e JOIN feed_registry r ON e.src = r.src
WHERE (r.retired IS NULL OR r.retired >= DATE '2022-12-17')
  AND e.dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND e.did IS NOT NULL
  AND CAST(('0x' || substr(md5('42:' || e.src || ':2022-12-17:' || e.did), 1, 8)) AS BIGINT) < floor(r.default_fraction * 4294967296)
