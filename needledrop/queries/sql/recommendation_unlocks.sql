SELECT user_id, min(seq) OVER so_far AS first_seq, seq AS unlock_seq,
    sum(action_score) OVER so_far::BIGINT AS score_at_unlock
FROM scored_interactions
WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
QUALIFY count(*) OVER so_far = 10
