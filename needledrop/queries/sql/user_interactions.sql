SELECT user_id, count(*) AS interaction_count, sum(action_score)::BIGINT AS total_preference_score
FROM scored_interactions
GROUP BY user_id
HAVING interaction_count >= 10
