SELECT record_key, record_value, topic, partition_id, record_offset,
    make_timestamp(epoch_us(broker_time)) AS broker_time
FROM count_changelog
QUALIFY record_value IS NOT NULL AND row_number() OVER (
    PARTITION BY topic, record_key
    ORDER BY broker_time DESC, partition_id DESC, record_offset DESC
) = 1
