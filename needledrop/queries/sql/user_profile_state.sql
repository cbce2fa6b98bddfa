WITH favorite AS (
    SELECT user_id, artist_name AS top_artist, sum(action_score)::BIGINT AS top_score
    FROM scored_interactions
    WHERE artist_name IS NOT NULL
    GROUP BY user_id, artist_name
    HAVING top_score > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY top_score DESC, min(seq)) = 1
)
SELECT interactions.user_id, count(*) AS interaction_count, count(DISTINCT track_id) AS seen_tracks,
    count(DISTINCT artist_name) AS artists_met, top_artist, top_score
FROM interactions LEFT JOIN favorite ON favorite.user_id IS NOT DISTINCT FROM interactions.user_id
GROUP BY ALL
