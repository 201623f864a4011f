SELECT * FROM feed_events
WHERE dt BETWEEN DATE '2022-12-25' AND DATE '2022-12-31' AND app_bundle IN (
  SELECT app_bundle FROM feed_events
  WHERE src = 'adlayer' AND dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24'
    AND CAST(('0x' || substr(md5('42:adlayer:2022-12-24:' || app_bundle), 1, 8)) AS BIGINT) < 858993459
)
