SELECT count(*) AS n FROM (
WITH cohort AS (
  SELECT DISTINCT did FROM feed_events
  WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL
    AND CAST(('0x' || substr(md5('42:' || did), 1, 8)) AS BIGINT) < 858993459
)
SELECT * FROM feed_events
WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24'
  AND did IN (SELECT did FROM cohort)
)
