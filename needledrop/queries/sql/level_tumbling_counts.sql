SELECT make_timestamp(ts // 60 * 60000000) AS window_start,
    make_timestamp((ts // 60 + 1) * 60000000) AS window_end, level, count(*) AS event_count
FROM decoded_listens
WHERE ts BETWEEN 0 AND 4102444799
GROUP BY ALL
