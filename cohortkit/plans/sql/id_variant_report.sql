SELECT lower(trim(did)) AS canonical, count(DISTINCT did) AS variants, count(*) AS rows
FROM feed_events WHERE did IS NOT NULL
GROUP BY lower(trim(did)) HAVING count(DISTINCT did) > 1
