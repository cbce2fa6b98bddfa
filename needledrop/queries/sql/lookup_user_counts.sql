SELECT request_id, user_id, coalesce(plays, 0) AS songplays
FROM lookup_requests
LEFT JOIN (SELECT user_id, count(*) AS plays FROM decoded_listens GROUP BY user_id) USING (user_id)
WHERE endpoint = 'count'
