WITH used AS (
  SELECT DISTINCT did, app_bundle AS app FROM feed_events
  WHERE dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24' AND did IS NOT NULL AND app_bundle IS NOT NULL
    AND trim(did) <> '00000000-0000-0000-0000-000000000000'
), sizes AS (SELECT app, count(*) AS devices FROM used GROUP BY app)
SELECT a.app AS app_a, b.app AS app_b, any_value(x.devices) AS devices_a, any_value(y.devices) AS devices_b, count(*) AS common,
  count(*) / (any_value(x.devices) + any_value(y.devices) - count(*)) AS jaccard
FROM used a JOIN used b ON a.did = b.did AND a.app < b.app JOIN sizes x ON x.app = a.app JOIN sizes y ON y.app = b.app
GROUP BY a.app, b.app
