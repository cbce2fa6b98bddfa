SELECT
    CASE WHEN album_id IS NOT NULL THEN 'album' WHEN artist_id IS NOT NULL THEN 'artist'
        ELSE 'total' END AS grain,
    artist_id, album_id,
    count(*) AS total_interactions,
    sum(action_score)::BIGINT AS popularity_score,
    sum(action_score * coalesce(playable.unit_price, 0))::DECIMAL(30, 2) AS revenue_score
FROM scored_interactions JOIN playable USING (track_id)
GROUP BY ROLLUP (artist_id, album_id)
HAVING total_interactions > 0
