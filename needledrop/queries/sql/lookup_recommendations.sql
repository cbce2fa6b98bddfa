SELECT request_id, asked.user_id, saved.user_id IS NOT NULL AS found,
    track_id, track_name, artist_name, album_title,
    '$' || unit_price::VARCHAR::DECIMAL(38, 2) AS price_text, generated_at
FROM lookup_requests AS asked
LEFT JOIN saved_recommendations AS saved ON saved.user_id = asked.user_id
WHERE endpoint = 'recommendation'
