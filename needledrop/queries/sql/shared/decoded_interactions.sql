SELECT partition_id, record_offset, broker_time, payload IS NOT NULL AS is_object,
    payload ->> 'user_id' AS user_id,
    try_cast(regexp_extract((payload -> 'track_id'), '^-?\d+$') AS BIGINT) AS track_id,
    payload ->> 'track_name' AS track_name,
    payload ->> 'artist_name' AS artist_name,
    payload ->> 'album_title' AS album_title,
    try_cast(regexp_extract((payload -> 'track_length_ms'), '^-?\d+$') AS INTEGER)
        AS track_length_ms,
    try_cast((payload -> 'unit_price')::VARCHAR AS DOUBLE) AS unit_price,
    payload ->> 'action_type' AS action_type,
    payload ->> 'timestamp' AS client_time,
    CASE action_type WHEN 'like' THEN 3 WHEN 'play' THEN 1 WHEN 'skip' THEN -1
        WHEN 'dislike' THEN -3 ELSE 0 END AS action_score,
    (try_cast(unit_price::VARCHAR AS DECIMAL(24, 12)) * 1000000000000)::HUGEINT AS price_picos
FROM event_documents
WHERE source_table = 'interaction_records'
