SELECT liked.user_id, track_id, track_name, artist_name, album_title,
    coalesce(unit_price, 0)::DOUBLE AS unit_price, score::DOUBLE AS score,
    row_number() OVER (
        PARTITION BY liked.user_id
        ORDER BY score DESC, first_seq, playable.unit_price DESC NULLS FIRST, track_id
    )::INTEGER AS place
FROM (
    SELECT user_id, artist_name, sum(action_score) AS score, min(seq) AS first_seq,
        sum(count(*)) OVER (PARTITION BY user_id) AS user_events
    FROM scored_interactions
    GROUP BY user_id, artist_name
) AS liked
JOIN playable USING (artist_name)
ANTI JOIN interactions AS seen
    ON seen.user_id IS NOT DISTINCT FROM liked.user_id AND seen.track_id = playable.track_id
WHERE score > 0 AND user_events >= 10
