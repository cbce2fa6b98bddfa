WITH dated AS (
    SELECT make_timestamp(ts * 1000000)::DATE AS event_date, nullif(user_id, '') AS listener, level
    FROM timed_listens
), visits AS (
    SELECT listener, list(DISTINCT event_date) AS dates FROM dated GROUP BY listener
)
SELECT event_date, count(*) AS event_count,
    count(DISTINCT listener) AS active_users,
    count(DISTINCT listener) FILTER (level = 'paid') AS paid_users,
    count(DISTINCT listener) FILTER (event_date = list_min(dates)) AS new_users,
    count(DISTINCT listener) FILTER (list_contains(dates, event_date - 1)) AS returning_users
FROM dated LEFT JOIN visits USING (listener)
GROUP BY event_date
