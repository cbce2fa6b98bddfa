WITH weighted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_events,
        if(row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) <= 5, 3, 1) AS weight
    FROM scored_interactions
), liked AS (
    SELECT user_id, artist_name, sum(action_score * weight) AS score, min(seq) AS first_seq
    FROM weighted
    WHERE user_events >= 10
    GROUP BY ALL
    HAVING score > 0
)
SELECT user_id, track_id, track_name, artist_name, album_title,
    coalesce(unit_price, 0)::DOUBLE AS unit_price, score::DOUBLE AS score
FROM liked
JOIN playable USING (artist_name)
ANTI JOIN interactions AS seen
    ON seen.user_id IS NOT DISTINCT FROM liked.user_id AND seen.track_id = playable.track_id
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY score DESC, first_seq, playable.unit_price DESC NULLS FIRST, track_id
) = 1
