SELECT seq, artist, row_number() OVER (PARTITION BY artist ORDER BY seq) AS songplays FROM listens
