SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
    count(track_id) AS track_events
FROM (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS session
    FROM (
        SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS silence
        FROM timed_listens
        WHERE user_id <> ''
    )
)
GROUP BY user_id, session
