SELECT * FROM picks_per_event
