SELECT * FROM feed_events WHERE did IS NOT NULL
