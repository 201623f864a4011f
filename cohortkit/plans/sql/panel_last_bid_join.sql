WITH records AS (
  SELECT row_number() OVER () AS copy, event_id, did, ts FROM feed_events
  WHERE src = 'panelkit' AND dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24'
    AND did IN (SELECT did FROM cohort_snapshots WHERE src = 'panelkit' AND dt = DATE '2022-12-17' AND did IS NOT NULL)
), bids AS (
  SELECT did, event_id, src, ts, bid_price FROM feed_events
  WHERE src IN (SELECT src FROM feed_registry WHERE feed_kind = 'bidstream')
)
SELECT r.event_id, r.did, r.ts, b.event_id AS bid_event_id, b.src AS bid_src, b.ts AS bid_ts, b.bid_price
FROM records r LEFT JOIN bids b ON b.did = r.did AND b.ts <= r.ts AND b.ts >= r.ts - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY r.copy ORDER BY b.ts DESC, b.event_id DESC NULLS LAST, b.src DESC, b.bid_price DESC NULLS LAST) = 1
