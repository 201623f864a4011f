SELECT DISTINCT did, 'panelkit' AS src, DATE '2023-01-14' AS dt
FROM feed_events
WHERE src = 'panelkit' AND dt BETWEEN DATE '2023-01-08' AND DATE '2023-01-14'
  AND trim(did) <> '00000000-0000-0000-0000-000000000000'
  AND CAST(('0x' || substr(md5('42:panelkit:2023-01-14:' || did), 1, 8)) AS BIGINT) < 858993459
