WITH restored AS (
    SELECT replace(topic, '-counts', '') AS counter, try(decode(record_key)) AS counter_key,
        try_cast(try(decode(record_value)) AS BIGINT) AS restored_count,
        restored_count AS songplays
    FROM compacted_changelog
    WHERE topic IN ('user-counts', 'artist-counts') AND counter_key IS NOT NULL
        AND regexp_full_match(try(decode(record_value)), '[0-9]{1,18}')
)
SELECT counter, counter_key, coalesce(sum(restored_count), 0)::BIGINT AS restored_count,
    sum(songplays)::BIGINT AS songplays
FROM (FROM restored UNION ALL BY NAME FROM live_play_counts)
GROUP BY ALL
