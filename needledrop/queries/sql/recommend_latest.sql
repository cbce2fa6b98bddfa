SELECT user_id, seq AS pick_seq, * EXCLUDE (user_id, seq, event_number)
FROM picks_per_event
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
