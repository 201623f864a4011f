SELECT * FROM feed_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, dt, src) = 1
