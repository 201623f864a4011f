WITH r AS (
  SELECT src, dt, did, CAST(('0x' || substr(md5('42:' || did), 1, 8)) AS BIGINT) < 214748364 AS drawn FROM feed_events
  WHERE did IS NOT NULL AND dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24'
)
SELECT src, dt, count(*) AS records, count(DISTINCT did) AS devices,
  count(*) FILTER (WHERE drawn) / CAST(0.05 AS DOUBLE) AS est_records,
  count(DISTINCT did) FILTER (WHERE drawn) / CAST(0.05 AS DOUBLE) AS est_devices
FROM r GROUP BY src, dt
