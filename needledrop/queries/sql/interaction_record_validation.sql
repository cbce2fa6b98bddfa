WITH expected AS (
    SELECT source_table, partition_id, record_offset, unnest(if(payload IS NULL, ['*'], [
        'user_id', 'track_id', 'track_name', 'artist_name', 'album_title', 'track_length_ms',
        'unit_price', 'action_type', 'timestamp'
    ])) AS field_name
    FROM event_documents
    WHERE source_table = 'interaction_records'
)
SELECT partition_id, record_offset, field_name,
    CASE WHEN field_name = '*' THEN 'not_object' WHEN field_type IS NULL THEN 'missing'
        ELSE 'wrong_type' END AS problem
FROM expected
LEFT JOIN payload_fields USING (source_table, partition_id, record_offset, field_name)
WHERE field_type IS NULL OR field_type <> 'NULL' AND CASE field_name
    WHEN 'track_id' THEN field_type NOT LIKE '%BIGINT' OR try_cast(field_text AS BIGINT) IS NULL
    WHEN 'track_length_ms'
        THEN field_type NOT LIKE '%BIGINT' OR try_cast(field_text AS INTEGER) IS NULL
    WHEN 'unit_price' THEN field_type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ELSE field_type <> 'VARCHAR' END
