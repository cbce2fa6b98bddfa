WITH marked AS (
    SELECT user_id, ts, seq, level,
        level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts, seq) AS opens
    FROM listens
    WHERE user_id <> '' AND level IN ('free', 'paid') AND ts >= 0 AND ts < 4102444800
), periods AS (
    SELECT user_id, period_number, level, min(ts) AS valid_from, count(*) AS event_count
    FROM (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, seq) AS period_number
        FROM marked
    )
    GROUP BY ALL
)
SELECT user_id, period_number::BIGINT AS period_number, level, valid_from,
    lead(valid_from) OVER (PARTITION BY user_id ORDER BY period_number) AS valid_to, event_count
FROM periods
