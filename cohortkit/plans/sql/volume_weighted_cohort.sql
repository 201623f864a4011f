WITH volumes AS (
  SELECT did, count(*) AS records FROM feed_events
  WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL GROUP BY did
), bounds AS (
  -- With every device of more than b records drawn for certain, the others share what is left of the expected size.
  SELECT b, (SELECT sum(records) FROM volumes WHERE records <= b)
    / (0.05 * (SELECT count(*) FROM volumes) - (SELECT count(*) FROM volumes WHERE records > b)) AS t
  FROM (SELECT DISTINCT records AS b FROM volumes)
), threshold AS (SELECT t FROM bounds WHERE t >= b ORDER BY b DESC LIMIT 1),
chances AS (SELECT did, records, least(1.0, records / t) AS chance FROM volumes, threshold)
SELECT did, 'bidgrid' AS src, DATE '2022-12-17' AS dt, records, chance, 1 / chance AS weight FROM chances
WHERE CAST(('0x' || substr(md5('42:bidgrid:2022-12-17:' || did), 1, 8)) AS BIGINT) < chance * 4294967296
