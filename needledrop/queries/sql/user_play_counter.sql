SELECT partition_id, record_offset, user_id,
    row_number() OVER (
        PARTITION BY user_id ORDER BY broker_time, partition_id, record_offset
    ) AS songplays,
    format('User {} has listened to {} songs.', coalesce(user_id, 'None'), songplays) AS message
FROM decoded_listens
WHERE is_object
