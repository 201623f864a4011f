SELECT e.* FROM feed_events e
JOIN cohort_snapshots s ON e.did = s.did
WHERE e.src = 'bidgrid' AND e.dt = DATE '2022-12-20' AND s.src = 'bidgrid' AND s.dt = DATE '2022-12-17'
UNION ALL
SELECT e.* FROM feed_events e
JOIN cohort_snapshots s ON e.did = s.did
WHERE e.src = 'bidgrid' AND e.dt = DATE '2022-12-20' AND s.src = 'bidgrid' AND s.dt = DATE '2022-12-17'
