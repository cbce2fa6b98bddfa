SELECT *, NOT in_catalog OR repriced OR seen OR coalesce(artist_score <= 0, false) AS stale
FROM (
    SELECT saved.user_id, saved.track_id, playable.track_id IS NOT NULL AS in_catalog,
        playable.track_id IS NOT NULL AND abs(
            coalesce(playable.unit_price, 0) - saved.unit_price::VARCHAR::DECIMAL(24, 12)
        ) >= 0.005 AS repriced,
        EXISTS (
            FROM interactions WHERE user_id = saved.user_id AND track_id = saved.track_id
        ) AS seen,
        (
            SELECT sum(action_score)::BIGINT FROM scored_interactions
            WHERE user_id = saved.user_id AND artist_name = saved.artist_name
        ) AS artist_score
    FROM saved_recommendations AS saved LEFT JOIN playable ON playable.track_id = saved.track_id
)
