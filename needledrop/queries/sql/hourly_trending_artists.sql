WITH plays AS (
    SELECT ts // 3600 AS hour, artist, count(*) AS songplays
    FROM timed_listens
    WHERE artist IS NOT NULL
    GROUP BY ALL
)
SELECT make_timestamp(plays.hour * 3600000000) AS hour_start,
    row_number() OVER (
        PARTITION BY plays.hour ORDER BY plays.songplays DESC, plays.artist
    )::INTEGER AS place,
    plays.artist, plays.songplays, coalesce(earlier.songplays, 0) AS previous_plays
FROM plays
LEFT JOIN plays AS earlier ON earlier.artist = plays.artist AND earlier.hour = plays.hour - 1
QUALIFY place <= 10
