WITH cohort AS (
  SELECT did FROM cohort_snapshots
  WHERE src = 'tapstream' AND dt = DATE '2022-12-24' AND did IS NOT NULL
), week AS (
  SELECT src, did FROM feed_events
  WHERE dt BETWEEN DATE '2022-12-25' AND DATE '2022-12-31' AND did IS NOT NULL
), matched AS (
  SELECT src, did IN (SELECT did FROM cohort) AS exact FROM week
  WHERE lower(trim(did)) IN (SELECT lower(trim(did)) FROM cohort)
)
SELECT src,
  count(*) FILTER (WHERE exact) AS exact_records,
  count(*) AS canonical_records,
  count(*) - count(*) FILTER (WHERE exact) AS missed_records
FROM matched GROUP BY src
