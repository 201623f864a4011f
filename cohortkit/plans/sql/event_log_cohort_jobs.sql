SELECT * FROM events
WHERE event_type = 'click' AND CAST(ts AS DATE) BETWEEN DATE '2024-01-14' AND DATE '2024-01-20' AND user_id IN (
  SELECT user_id FROM events
  WHERE event_type = 'click' AND CAST(ts AS DATE) BETWEEN DATE '2024-01-07' AND DATE '2024-01-13'
    AND CAST(('0x' || substr(md5('42:click:2024-01-13:' || CAST(user_id AS VARCHAR)), 1, 8)) AS BIGINT) < 858993459
)
