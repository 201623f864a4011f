SELECT * FROM feed_events WHERE src = 'o''reach' AND dt = DATE '2022-12-20'
