SELECT make_timestamp(half_minute * 30000000) AS window_start,
    make_timestamp((half_minute + 2) * 30000000) AS window_end, level, count(*) AS event_count
FROM (
    SELECT level, unnest([ts // 30 - 1, ts // 30]) AS half_minute
    FROM decoded_listens
    WHERE ts BETWEEN 0 AND 4102444799
)
GROUP BY ALL
