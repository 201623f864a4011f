SELECT e.* FROM feed_events e
WHERE e.dt = DATE '2023-01-09'
  AND e.did IN (SELECT did FROM cohort_snapshots WHERE src = 'geopulse' AND dt = DATE '2023-01-07')
