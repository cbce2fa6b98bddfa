SELECT user_id, artist_name,
    count(*) AS artist_interactions,
    sum(action_score)::BIGINT AS artist_score,
    CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) END AS origin
FROM (
    SELECT user_id, artist_name, action_score, 'archive' AS source FROM scored_interactions
    UNION ALL
    SELECT user_id, artist_name, action_score, 'live' FROM decoded_interactions
)
GROUP BY ALL
