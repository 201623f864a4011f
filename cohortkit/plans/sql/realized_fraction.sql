WITH ids AS (
  SELECT DISTINCT src, dt + CAST(6 - dayofweek(dt) AS INTEGER) AS week_end, did FROM feed_events WHERE did IS NOT NULL
), counted AS (
  SELECT src, week_end AS dt, count(*) AS population,
    count(*) FILTER (WHERE CAST(('0x' || substr(md5('42:' || src || ':' || strftime(week_end, '%Y-%m-%d') || ':' || did), 1, 8)) AS BIGINT) < 214748364) AS cohort_size
  FROM ids GROUP BY src, week_end
)
SELECT src, dt, population, cohort_size, cohort_size / population AS realized FROM counted
