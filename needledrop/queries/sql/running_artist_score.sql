SELECT seq, user_id, artist_name, action_score,
    sum(action_score) OVER (PARTITION BY user_id, artist_name ORDER BY seq)::BIGINT AS running_score
FROM scored_interactions
