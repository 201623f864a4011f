WITH cohort AS (
SELECT DISTINCT did, 'tapstream' AS src, DATE '2023-01-07' AS dt
FROM feed_events
WHERE src = 'tapstream' AND dt BETWEEN DATE '2023-01-01' AND DATE '2023-01-07' AND did IS NOT NULL
  AND CAST(('0x' || substr(md5('42:tapstream:2023-01-07:' || did), 1, 8)) AS BIGINT) < 214748364
)
SELECT * FROM feed_events
WHERE src = 'tapstream' AND dt = DATE '2023-01-10' AND did IN (SELECT did FROM cohort)
