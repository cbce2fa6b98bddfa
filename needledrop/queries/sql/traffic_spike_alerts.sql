SELECT make_timestamp(minute * 60000000) AS minute_start, record_count, recent / 30 AS baseline,
    record_count >= 5 AND record_count * 10 >= recent
        AND minute >= min(minute) OVER () + 30 AS spike
FROM (
    SELECT minute, count(*) AS record_count,
        coalesce(sum(count(*)) OVER (
            ORDER BY minute RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING
        ), 0) AS recent
    FROM (SELECT floor(epoch(broker_time) / 60)::BIGINT AS minute FROM listen_records)
    GROUP BY minute
)
