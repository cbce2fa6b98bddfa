SELECT track_id, track_name, album_id, album_title, artist_id, artist_name, track_length_ms,
    unit_price::DOUBLE AS unit_price
FROM playable
