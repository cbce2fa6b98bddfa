SELECT partition_id, record_offset, artist,
    row_number() OVER (
        PARTITION BY artist ORDER BY broker_time, partition_id, record_offset
    ) AS songplays,
    format('Artist {} has been played {} times.', coalesce(artist, 'None'), songplays) AS message
FROM decoded_listens
WHERE is_object
