SELECT user_id, count(*) AS songplays FROM decoded_listens WHERE user_id <> '' GROUP BY user_id
