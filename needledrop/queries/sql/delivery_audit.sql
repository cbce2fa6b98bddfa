SELECT source_table, topic, partition_id,
    count(*) AS record_count,
    min(record_offset) AS first_offset,
    max(record_offset) AS last_offset,
    last_offset - first_offset + 1 - record_count AS missing_offsets,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS payload_bytes,
    count(*) - count(record_key) AS keyless_records,
    max(key_records) AS top_key_records,
    make_timestamp(epoch_us(max(broker_time))) AS last_arrival
FROM (
    SELECT *, count(record_key) OVER (
        PARTITION BY source_table, topic, partition_id, record_key
    ) AS key_records
    FROM (
        SELECT 'listen_records' AS source_table, * FROM listen_records
        UNION ALL SELECT 'interaction_records', * FROM interaction_records
        UNION ALL SELECT 'count_changelog', * FROM count_changelog
    )
)
GROUP BY source_table, topic, partition_id
