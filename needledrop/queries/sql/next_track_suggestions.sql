SELECT track_id,
    row_number() OVER (
        PARTITION BY track_id ORDER BY count(*) DESC, next_track_id
    )::INTEGER AS place,
    next_track_id, count(*) AS transitions
FROM (
    SELECT track_id, lead(track_id) OVER (
        PARTITION BY user_id, session_id ORDER BY item_in_session, seq
    ) AS next_track_id
    FROM listens
    WHERE user_id <> '' AND session_id IS NOT NULL AND item_in_session IS NOT NULL
        AND track_id IS NOT NULL
)
WHERE track_id <> next_track_id
GROUP BY track_id, next_track_id
QUALIFY place <= 3
