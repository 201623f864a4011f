SELECT lineitem.*, o_custkey
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IN (
  SELECT c_custkey FROM customer
  WHERE CAST(('0x' || substr(md5('42:' || CAST(c_custkey AS VARCHAR)), 1, 8)) AS BIGINT) < 429496729
)
