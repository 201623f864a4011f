WITH points AS (
  SELECT did, CAST(('0x' || substr(md5('42:' || did), 1, 8)) AS BIGINT) AS h FROM (SELECT DISTINCT did FROM feed_events WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL)
)
SELECT did,
  CAST(CASE WHEN h < 42949672 THEN 0.01 WHEN h < 214748364 THEN 0.05 ELSE 0.2 END AS DOUBLE) AS tier
FROM points WHERE h < 858993459
