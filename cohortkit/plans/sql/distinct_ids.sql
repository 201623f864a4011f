SELECT DISTINCT did, src FROM feed_events
WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL
