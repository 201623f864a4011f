WITH weekly AS (
  SELECT *, dt + CAST(6 - dayofweek(dt) AS INTEGER) AS week_end FROM feed_events
), feed_weeks AS (
  SELECT src, default_fraction, CAST(e AS DATE) AS e
  FROM feed_registry, generate_series(TIMESTAMP '2022-12-10', TIMESTAMP '2023-01-14', INTERVAL 7 DAYS) AS s(e)
  WHERE onboarded <= e AND (retired IS NULL OR retired >= e)
), cohorts AS (
  SELECT DISTINCT src, e, did FROM weekly JOIN feed_weeks USING (src)
  WHERE week_end = e AND did IS NOT NULL
    AND CAST(('0x' || substr(md5('42:' || src || ':' || strftime(e, '%Y-%m-%d') || ':' || did), 1, 8)) AS BIGINT)
      < floor(default_fraction * 4294967296)
)
SELECT weekly.* EXCLUDE (week_end), e AS snapshot_dt
FROM weekly JOIN cohorts ON weekly.src = cohorts.src AND weekly.did = cohorts.did AND week_end - 7 = e
