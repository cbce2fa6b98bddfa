SELECT artist_name,
    row_number() OVER (
        PARTITION BY artist_name ORDER BY shared_fans / either_fans DESC, similar_artist
    )::INTEGER AS place,
    similar_artist, shared_fans, shared_fans / either_fans AS similarity
FROM fan_overlap
QUALIFY place <= 10
