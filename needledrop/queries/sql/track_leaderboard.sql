SELECT
    row_number() OVER (
        ORDER BY popularity_score * cents DESC, track_id, track_name, artist_name, album_title
    )::INTEGER AS place,
    track_id, track_name, artist_name, album_title, popularity_score,
    popularity_score * cents / 100 AS revenue_score
FROM archive_track_totals
QUALIFY place <= 20
