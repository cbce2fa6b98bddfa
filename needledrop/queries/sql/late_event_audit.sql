SELECT seq, level, ts,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_ts,
    newest_ts - (ts // 60 + 1) * 60 + 1 AS needed_delay
FROM timed_listens
QUALIFY (ts // 60 + 1) * 60 <= newest_ts - 120
