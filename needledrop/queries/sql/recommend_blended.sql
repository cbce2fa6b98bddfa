WITH rated AS (
    SELECT user_id, artist_id, album_id, genre, action_score
    FROM (FROM scored_interactions QUALIFY count(*) OVER (PARTITION BY user_id) >= 10)
    JOIN playable USING (track_id)
), by_artist AS (
    SELECT user_id, artist_id, sum(action_score) AS score FROM rated GROUP BY ALL
), by_album AS (
    SELECT user_id, album_id, sum(action_score) AS score FROM rated GROUP BY ALL
), by_genre AS (
    SELECT user_id, genre, sum(action_score) AS score FROM rated GROUP BY ALL
)
SELECT by_artist.user_id, track_id,
    (by_artist.score + coalesce(by_album.score, 0) + coalesce(by_genre.score, 0))::BIGINT
        AS affinity,
    unit_price, (affinity * unit_price)::DECIMAL(30, 2) AS revenue_score
FROM by_artist
JOIN playable USING (artist_id)
LEFT JOIN by_album
    ON by_album.user_id IS NOT DISTINCT FROM by_artist.user_id
    AND by_album.album_id = playable.album_id
LEFT JOIN by_genre
    ON by_genre.user_id IS NOT DISTINCT FROM by_artist.user_id AND by_genre.genre = playable.genre
ANTI JOIN interactions AS seen
    ON seen.user_id IS NOT DISTINCT FROM by_artist.user_id AND seen.track_id = playable.track_id
WHERE by_artist.score > 0 AND unit_price > 0 AND affinity > 0
QUALIFY row_number() OVER (PARTITION BY by_artist.user_id ORDER BY revenue_score DESC, track_id) = 1
