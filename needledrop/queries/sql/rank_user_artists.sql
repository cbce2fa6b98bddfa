SELECT user_id, artist_name, sum(action_score)::BIGINT AS artist_score, min(seq) AS first_seq,
    row_number() OVER (PARTITION BY user_id ORDER BY artist_score DESC, first_seq) AS artist_rank
FROM scored_interactions
GROUP BY user_id, artist_name
HAVING artist_score > 0
