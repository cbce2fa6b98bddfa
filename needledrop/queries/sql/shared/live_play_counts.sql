SELECT 'user' AS counter, user_id AS counter_key, count(*) AS songplays
FROM decoded_listens WHERE is_object GROUP BY user_id
UNION ALL
SELECT 'artist', artist, count(*) FROM decoded_listens WHERE is_object GROUP BY artist
