WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY broker_time, partition_id, record_offset
    ) AS event_number
    FROM decoded_interactions
), liked AS (
    SELECT step.user_id, step.event_number, past.artist_name,
        sum(past.action_score) AS score, min(past.event_number) AS first_met
    FROM numbered AS step
    JOIN numbered AS past
        ON past.user_id IS NOT DISTINCT FROM step.user_id AND past.event_number <= step.event_number
    WHERE step.event_number >= 10
    GROUP BY ALL
    HAVING score > 0
), picked AS (
    SELECT user_id, track_id, track_name, artist_name, album_title,
        coalesce(unit_price, 0)::DOUBLE AS unit_price, score::DOUBLE AS score
    FROM liked
    JOIN playable USING (artist_name)
    ANTI JOIN numbered AS seen ON seen.user_id IS NOT DISTINCT FROM liked.user_id
        AND seen.track_id = playable.track_id AND seen.event_number <= liked.event_number
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY event_number DESC, score DESC, first_met,
            playable.unit_price DESC NULLS FIRST, track_id
    ) = 1
)
-- All columns but generated_at, which is read off the clock.
SELECT * FROM picked
UNION ALL
SELECT * EXCLUDE (generated_at) FROM saved_recommendations ANTI JOIN picked USING (user_id)
