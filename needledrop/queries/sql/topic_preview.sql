SELECT row_number() OVER (ORDER BY partition_id, record_offset)::INTEGER AS preview_rank,
    partition_id, record_offset, document AS data
FROM event_documents
WHERE source_table = 'listen_records'
QUALIFY preview_rank <= 10
