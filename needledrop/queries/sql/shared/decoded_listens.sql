SELECT partition_id, record_offset, broker_time, payload IS NOT NULL AS is_object,
    try_cast(regexp_extract((payload -> 'ts'), '^-?\d+$') AS BIGINT) AS ts,
    payload ->> 'auth' AS auth,
    payload ->> 'page' AS page,
    payload ->> 'song' AS song,
    payload ->> 'level' AS level,
    payload ->> 'artist' AS artist,
    payload ->> 'gender' AS gender,
    payload ->> 'method' AS method,
    try_cast(regexp_extract((payload -> 'status'), '^-?\d+$') AS INTEGER) AS status,
    payload ->> 'userId' AS user_id,
    payload ->> 'lastName' AS last_name,
    payload ->> 'location' AS location,
    try_cast(regexp_extract((payload -> 'track_id'), '^-?\d+$') AS BIGINT) AS track_id,
    payload ->> 'firstName' AS first_name,
    try_cast(regexp_extract((payload -> 'sessionId'), '^-?\d+$') AS BIGINT) AS session_id,
    payload ->> 'userAgent' AS user_agent,
    try_cast(regexp_extract((payload -> 'registration'), '^-?\d+$') AS BIGINT) AS registration,
    try_cast(regexp_extract((payload -> 'itemInSession'), '^-?\d+$') AS INTEGER) AS item_in_session
FROM event_documents
WHERE source_table = 'listen_records'
