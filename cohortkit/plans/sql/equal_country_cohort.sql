WITH named AS (
  SELECT did, upper(trim(country)) AS country, count(*) AS n FROM feed_events
  WHERE src = 'bidgrid' AND dt BETWEEN DATE '2022-12-11' AND DATE '2022-12-17' AND did IS NOT NULL AND country IS NOT NULL
  GROUP BY ALL
), homes AS (
  SELECT did, country FROM named QUALIFY row_number() OVER (PARTITION BY did ORDER BY n DESC, country) = 1
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY country) AS size,
    row_number() OVER (PARTITION BY country ORDER BY substr(md5('42:' || did), 1, 8), did) AS place
  FROM homes
)
SELECT did, 'bidgrid' AS src, DATE '2022-12-17' AS dt, country, size / least(size, 20) AS weight FROM ranked WHERE place <= 20
