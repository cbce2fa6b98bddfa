SELECT user_id, genre,
    count(*) AS genre_interactions,
    sum(action_score)::BIGINT AS genre_score,
    sign(sum(price_picos)) * ((abs(sum(price_picos)) // count(price_picos) + 5000000000)
        // 10000000000) / 100 AS avg_price
FROM scored_interactions LEFT JOIN tracks USING (track_id)
GROUP BY ALL
HAVING genre_score > 0
