SELECT 'tracks' AS source_table, track_id AS row_id, 'no_album' AS finding
FROM tracks ANTI JOIN albums USING (album_id)
UNION ALL
SELECT 'tracks', track_id, 'no_artist'
FROM tracks JOIN albums USING (album_id) ANTI JOIN artists USING (artist_id)
UNION ALL
SELECT 'tracks', track_id, 'no_price' FROM tracks WHERE unit_price IS NULL
UNION ALL
SELECT 'albums', album_id, 'no_artist' FROM albums ANTI JOIN artists USING (artist_id)
UNION ALL
SELECT 'artists', artist_id, 'no_name' FROM artists WHERE artist_name IS NULL
UNION ALL
SELECT 'artists', artist_id, 'shared_name' FROM artists
QUALIFY count(artist_name) OVER (PARTITION BY artist_name) > 1
