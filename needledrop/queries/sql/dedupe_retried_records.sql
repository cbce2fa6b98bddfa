SELECT record_key, record_value, topic, partition_id, record_offset,
    make_timestamp(micros) AS broker_time
FROM (SELECT *, epoch_us(broker_time) AS micros FROM interaction_records)
QUALIFY coalesce(micros - lag(micros) OVER (
    PARTITION BY record_key, record_value ORDER BY micros, partition_id, record_offset
) > 600000000, true)
