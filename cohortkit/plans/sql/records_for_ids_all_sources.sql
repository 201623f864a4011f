SELECT e.* FROM feed_events e
WHERE e.dt = DATE '2022-12-27'
  AND e.did IN (SELECT did FROM cohort_snapshots WHERE src = 'panelkit' AND dt = DATE '2022-12-24')
