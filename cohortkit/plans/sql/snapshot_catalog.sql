SELECT src, dt, count(*) AS row_count, count(DISTINCT did) AS id_count,
  count(*) FILTER (WHERE did IS NULL) AS null_count,
  count(did) > count(DISTINCT did) AS repeated
FROM cohort_snapshots GROUP BY src, dt
