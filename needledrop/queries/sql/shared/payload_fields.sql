SELECT source_table, partition_id, record_offset, field.key AS field_name,
    arg_max(field.type, field.id) AS field_type,
    arg_max(field.value::VARCHAR, field.id) AS field_text
FROM event_documents, json_each(payload) AS field
GROUP BY ALL
