SELECT user_id, artist_name,
    count(*) AS artist_interactions,
    sum(action_score)::BIGINT AS artist_score,
    sign(sum(price_picos)) * ((abs(sum(price_picos)) // count(price_picos) + 5000000000)
        // 10000000000) / 100 AS avg_price
FROM scored_interactions
GROUP BY ALL
HAVING artist_score > 0
