WITH weekly AS (
  SELECT did, dt + CAST(6 - dayofweek(dt) AS INTEGER) AS week_end FROM feed_events
  WHERE src = 'panelkit' AND dt BETWEEN DATE '2022-12-04' AND DATE '2023-01-14' AND did IS NOT NULL
)
SELECT DISTINCT did, 'panelkit' AS src, week_end AS dt FROM weekly
WHERE CAST(('0x' || substr(md5('42:panelkit:' || strftime(week_end, '%Y-%m-%d') || ':' || did), 1, 8)) AS BIGINT) < 858993459
