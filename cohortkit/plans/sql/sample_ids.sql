SELECT DISTINCT did, 'bidgrid' AS src, DATE '2022-12-17' AS dt
FROM feed_events
WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL
  AND CAST(('0x' || substr(md5('42:' || did), 1, 8)) AS BIGINT) < 214748364
