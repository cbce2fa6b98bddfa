SELECT source_table, field_name,
    CASE WHEN field_type = 'VARCHAR' THEN 'string'
        WHEN field_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field_type) END AS json_type,
    count(*) AS record_count
FROM payload_fields
GROUP BY ALL
