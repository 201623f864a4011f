WITH r AS (
  SELECT coalesce(lower(trim(os)), 'unknown') AS os,
    coalesce(did IS NOT NULL AND CAST(('0x' || substr(md5('42:' || did), 1, 8)) AS BIGINT) < 214748364, false) AS drawn
  FROM feed_events WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24'
)
SELECT os,
  count(*) / (SELECT count(*) FROM r) AS population_share,
  CASE WHEN (SELECT count(*) FROM r WHERE drawn) > 0
       THEN count(*) FILTER (WHERE drawn) / (SELECT count(*) FROM r WHERE drawn) END AS sample_share
FROM r GROUP BY os
