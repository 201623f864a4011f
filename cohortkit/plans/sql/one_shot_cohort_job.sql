WITH cohort AS (
  SELECT DISTINCT did FROM feed_events
  WHERE dt BETWEEN DATE '2022-12-04' AND DATE '2022-12-10' AND did IS NOT NULL
    AND CAST(('0x' || substr(md5('124:' || did), 1, 8)) AS BIGINT) < 858993459
)
SELECT * FROM feed_events
WHERE dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17'
  AND did IN (SELECT did FROM cohort)
