SELECT artist_name, track_id, track_name, album_title, coalesce(unit_price, 0)::DOUBLE AS unit_price
FROM playable
WHERE artist_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artist_name ORDER BY playable.unit_price DESC NULLS FIRST, track_id
) = 1
