SELECT user_id, count(*) AS total_songs FROM decoded_listens GROUP BY user_id
