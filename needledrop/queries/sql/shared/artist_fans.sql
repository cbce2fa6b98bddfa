SELECT user_id, artist_name, count(*) OVER (PARTITION BY artist_name) AS fans
FROM scored_interactions
WHERE user_id <> '' AND artist_name IS NOT NULL
GROUP BY user_id, artist_name
HAVING sum(action_score) > 0
