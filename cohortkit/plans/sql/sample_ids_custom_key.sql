SELECT DISTINCT app_bundle, 'adlayer' AS src, DATE '2022-12-24' AS dt
FROM feed_events
WHERE src = 'adlayer' AND dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24' AND app_bundle IS NOT NULL
  AND CAST(('0x' || substr(md5('42:' || app_bundle), 1, 8)) AS BIGINT) < 858993459
