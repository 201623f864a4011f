WITH seen AS (
  SELECT did, lower(trim(os)) AS os, upper(trim(country)) AS country FROM feed_events
  WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL
), platforms AS (
  SELECT did, os FROM seen GROUP BY did, os
  QUALIFY row_number() OVER (PARTITION BY did ORDER BY count(*) DESC, os NULLS LAST) = 1
), homes AS (
  SELECT did, country FROM seen GROUP BY did, country
  QUALIFY row_number() OVER (PARTITION BY did ORDER BY count(*) DESC, country NULLS LAST) = 1
), candidates AS (
  SELECT did, os, country, band, did IN (
    SELECT did FROM feed_events
    WHERE src = 'adlayer' AND dt BETWEEN DATE '2022-12-18' AND DATE '2022-12-24' AND did IS NOT NULL
  ) AS reached
  FROM platforms JOIN homes USING (did) JOIN (SELECT did, length(bin(count(*))) - 1 AS band FROM seen GROUP BY did) USING (did)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY os, country, band, reached ORDER BY substr(md5('42:' || did), 1, 8), did) AS place
  FROM candidates
)
SELECT r.did, c.did AS control_did, r.os, r.country, r.band
FROM placed r JOIN placed c ON r.reached AND NOT c.reached AND r.place = c.place AND r.band = c.band
  AND r.os IS NOT DISTINCT FROM c.os AND r.country IS NOT DISTINCT FROM c.country
