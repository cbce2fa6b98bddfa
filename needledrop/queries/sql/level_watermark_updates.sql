-- The result when the whole archive arrives in one batch, so that nothing is late.
SELECT make_timestamp(ts // 60 * 60000000) AS window_start,
    make_timestamp((ts // 60 + 1) * 60000000) AS window_end, level, count(*) AS event_count
FROM timed_listens
GROUP BY ALL
