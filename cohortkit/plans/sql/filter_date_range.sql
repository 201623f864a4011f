SELECT * FROM feed_events WHERE dt BETWEEN DATE '2022-12-25' AND DATE '2023-01-07'
