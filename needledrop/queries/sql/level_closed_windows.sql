-- The result when the whole topic arrives in one batch, so that nothing is late.
SELECT make_timestamp(minute * 60000000) AS window_start,
    make_timestamp((minute + 1) * 60000000) AS window_end, level, count(*) AS event_count
FROM (
    SELECT level, ts // 60 AS minute
    FROM decoded_listens
    WHERE ts BETWEEN 0 AND 4102444799
    QUALIFY (minute + 1) * 60 <= max(ts) OVER () - 120
)
GROUP BY ALL
