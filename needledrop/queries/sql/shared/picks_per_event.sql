WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS event_number
    FROM scored_interactions
), liked AS (
    SELECT step.seq, step.user_id, step.event_number, past.artist_name,
        sum(past.action_score) AS score, min(past.seq) AS first_seq
    FROM numbered AS step
    JOIN numbered AS past ON past.user_id IS NOT DISTINCT FROM step.user_id AND past.seq <= step.seq
    WHERE step.event_number >= 10
    GROUP BY ALL
    HAVING score > 0
)
SELECT seq, user_id, event_number, track_id, track_name, artist_name, album_title,
    coalesce(unit_price, 0)::DOUBLE AS unit_price, score::DOUBLE AS score
FROM liked
JOIN playable USING (artist_name)
ANTI JOIN interactions AS seen ON seen.user_id IS NOT DISTINCT FROM liked.user_id
    AND seen.track_id = playable.track_id AND seen.seq <= liked.seq
QUALIFY row_number() OVER (
    PARTITION BY seq ORDER BY score DESC, first_seq, playable.unit_price DESC NULLS FIRST, track_id
) = 1
