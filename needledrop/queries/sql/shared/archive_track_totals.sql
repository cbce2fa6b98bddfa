SELECT track_id, track_name, artist_name, album_title,
    count(*) AS total_interactions,
    sum(action_score)::BIGINT AS popularity_score,
    sign(sum(price_picos)) * ((abs(sum(price_picos)) // count(price_picos) + 5000000000)
        // 10000000000) AS cents
FROM scored_interactions
GROUP BY ALL
HAVING popularity_score > 0
