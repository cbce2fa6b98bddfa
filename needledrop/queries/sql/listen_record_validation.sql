WITH expected AS (
    SELECT source_table, partition_id, record_offset, unnest(if(payload IS NULL, ['*'], [
        'ts', 'auth', 'page', 'song', 'level', 'artist', 'gender', 'method', 'status', 'userId',
        'lastName', 'location', 'track_id', 'firstName', 'sessionId', 'userAgent', 'registration',
        'itemInSession'
    ])) AS field_name
    FROM event_documents
    WHERE source_table = 'listen_records'
)
SELECT partition_id, record_offset, field_name,
    CASE WHEN field_name = '*' THEN 'not_object' WHEN field_type IS NULL THEN 'missing'
        ELSE 'wrong_type' END AS problem
FROM expected
LEFT JOIN payload_fields USING (source_table, partition_id, record_offset, field_name)
WHERE field_type IS NULL OR field_type <> 'NULL' AND CASE
    WHEN field_name IN ('ts', 'track_id', 'sessionId', 'registration')
        THEN field_type NOT LIKE '%BIGINT' OR try_cast(field_text AS BIGINT) IS NULL
    WHEN field_name IN ('status', 'itemInSession')
        THEN field_type NOT LIKE '%BIGINT' OR try_cast(field_text AS INTEGER) IS NULL
    ELSE field_type <> 'VARCHAR' END
