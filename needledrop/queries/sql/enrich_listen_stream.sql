SELECT seq, ts, user_id, listens.track_id, playable.track_id IS NOT NULL AS in_catalog,
    track_name, album_title, artist_name, genre, track_length_ms, unit_price::DOUBLE AS unit_price
FROM listens LEFT JOIN playable ON playable.track_id = listens.track_id
