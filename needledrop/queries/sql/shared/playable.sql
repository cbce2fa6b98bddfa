SELECT * FROM tracks JOIN albums USING (album_id) JOIN artists USING (artist_id)
