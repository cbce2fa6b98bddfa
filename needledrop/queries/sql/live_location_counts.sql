SELECT location, count(*) AS event_count FROM decoded_listens GROUP BY location
