WITH all_rows AS (
  SELECT row_number() OVER () AS copy, lower(trim(did)) AS device, src, dt,
    lower(trim(os)) AS os, upper(trim(country)) AS country, trim(app_bundle) AS app_bundle
  FROM sample_store WHERE did IS NOT NULL
), first_level AS (
  SELECT copy FROM all_rows r JOIN (
    SELECT os, country, app_bundle FROM all_rows GROUP BY ALL HAVING count(DISTINCT device) >= 10
  ) s ON r.os IS NOT DISTINCT FROM s.os AND r.country IS NOT DISTINCT FROM s.country AND r.app_bundle IS NOT DISTINCT FROM s.app_bundle
), after_first AS (
  SELECT * FROM all_rows WHERE copy NOT IN (SELECT copy FROM first_level)
), second_level AS (
  SELECT copy FROM after_first r JOIN (
    SELECT os, country FROM after_first GROUP BY ALL HAVING count(DISTINCT device) >= 10
  ) s ON r.os IS NOT DISTINCT FROM s.os AND r.country IS NOT DISTINCT FROM s.country
), after_second AS (
  SELECT * FROM after_first WHERE copy NOT IN (SELECT copy FROM second_level)
), third_level AS (
  SELECT copy FROM after_second r JOIN (
    SELECT os FROM after_second GROUP BY ALL HAVING count(DISTINCT device) >= 10
  ) s ON r.os IS NOT DISTINCT FROM s.os
)
SELECT device, src, dt, os, country, app_bundle FROM all_rows WHERE copy IN (SELECT copy FROM first_level)
UNION ALL
SELECT device, src, dt, os, country, '*' FROM all_rows WHERE copy IN (SELECT copy FROM second_level)
UNION ALL
SELECT device, src, dt, os, '*', '*' FROM all_rows WHERE copy IN (SELECT copy FROM third_level)
