SELECT source_table, partition_id, record_offset,
    CASE WHEN record_value IS NULL THEN 'null_payload'
        WHEN octet_length(record_value) = 0 THEN 'empty'
        WHEN value_text IS NULL THEN 'not_utf8'
        ELSE 'not_json' END AS reason,
    record_value
FROM event_documents
WHERE document IS NULL
