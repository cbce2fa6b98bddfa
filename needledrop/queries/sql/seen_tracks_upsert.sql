SELECT user_id, track_id, seq AS last_seq, action_type AS last_action
FROM interactions
WHERE track_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY user_id, track_id)
