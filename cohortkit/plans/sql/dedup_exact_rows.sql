SELECT DISTINCT * FROM feed_events
