SELECT src, count(*) AS records, count(DISTINCT did) AS devices
FROM feed_events
WHERE dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24'
  AND did IN (SELECT did FROM cohort_snapshots WHERE src = 'geopulse' AND dt = DATE '2022-12-17')
GROUP BY src
