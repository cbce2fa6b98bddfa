SELECT row_number() OVER (ORDER BY md5('0:' || track_id))::INTEGER AS place,
    track_id, track_name, artist_name, album_title, track_length_ms,
    unit_price::DOUBLE AS unit_price
FROM playable
QUALIFY place <= 25
