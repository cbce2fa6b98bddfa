WITH liked AS (
    SELECT user_id, artist_name, sum(action_score)::BIGINT AS artist_score
    FROM scored_interactions
    GROUP BY user_id, artist_name
    QUALIFY artist_score > 0 AND sum(count(*)) OVER (PARTITION BY user_id) >= 10
)
SELECT liked.*, count(playable.track_id) AS catalog_tracks,
    count(playable.track_id) - count(seen.track_id) AS unseen_tracks
FROM liked
LEFT JOIN playable ON playable.artist_name = liked.artist_name
LEFT JOIN (SELECT DISTINCT user_id, track_id FROM interactions) AS seen
    ON seen.user_id IS NOT DISTINCT FROM liked.user_id AND seen.track_id = playable.track_id
GROUP BY ALL
