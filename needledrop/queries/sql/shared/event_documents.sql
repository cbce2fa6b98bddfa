SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS payload
FROM (
    SELECT *, CASE WHEN json_valid(value_text) THEN value_text END AS document
    FROM (
        SELECT 'listen_records' AS source_table, *, try(decode(record_value)) AS value_text
        FROM listen_records
        UNION ALL
        SELECT 'interaction_records', *, try(decode(record_value)) FROM interaction_records
    )
)
