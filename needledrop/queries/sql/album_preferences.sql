SELECT user_id, artist_name, album_title,
    count(*) AS album_interactions,
    sum(action_score)::BIGINT AS album_score,
    sign(sum(price_picos)) * ((abs(sum(price_picos)) // count(price_picos) + 5000000000)
        // 10000000000) / 100 AS avg_price
FROM scored_interactions
GROUP BY ALL
HAVING album_score > 0
