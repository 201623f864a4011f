WITH candidates AS (
  SELECT * REPLACE (lower(trim(did)) AS did), CAST(ts AS DATE) AS event_day FROM feed_events
  WHERE src = 'tapstream' AND CAST(ts AS DATE) BETWEEN DATE '2022-12-18' AND DATE '2022-12-24'
    AND lower(trim(did)) IN (
      SELECT lower(trim(did)) FROM cohort_snapshots WHERE src = 'tapstream' AND dt = DATE '2022-12-17'
    )
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, dt, did, ts) = 1
