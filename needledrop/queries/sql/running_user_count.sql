SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS songplays FROM listens
