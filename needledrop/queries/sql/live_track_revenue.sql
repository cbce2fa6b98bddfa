SELECT * EXCLUDE (cents), cents / 100 AS avg_price, popularity_score * cents / 100 AS revenue_score
FROM (
    SELECT track_id, track_name, artist_name, album_title,
        count(*) AS total_interactions,
        sum(action_score)::BIGINT AS popularity_score,
        sign(sum(price_picos)) * ((abs(sum(price_picos)) // count(price_picos) + 5000000000)
            // 10000000000) AS cents
    FROM decoded_interactions
    GROUP BY ALL
)
WHERE popularity_score > 0
