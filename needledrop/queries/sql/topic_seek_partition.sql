SELECT topic, partition_id, record_offset, make_timestamp(epoch_us(broker_time)) AS broker_time,
    try(decode(record_key)) AS key_text, try(decode(record_value)) AS value_text
FROM listen_records
WHERE partition_id = 0 AND record_offset >= 0
