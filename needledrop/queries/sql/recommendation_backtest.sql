WITH marked AS (
    SELECT *, 5 * seq::HUGEINT <= min(seq) OVER () + 4 * max(seq::HUGEINT) OVER () AS early,
        action_type IN ('play', 'like') AS enjoyed
    FROM scored_interactions
), liked AS (
    SELECT user_id, artist_name, sum(action_score) AS score, min(seq) AS first_seq
    FROM marked
    WHERE early
    GROUP BY user_id, artist_name
    QUALIFY score > 0 AND sum(count(*)) OVER (PARTITION BY user_id) >= 10
), picked AS (
    SELECT user_id, track_id, artist_name
    FROM liked
    JOIN playable USING (artist_name)
    ANTI JOIN (FROM marked WHERE early) AS seen
        ON seen.user_id IS NOT DISTINCT FROM liked.user_id AND seen.track_id = playable.track_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY score DESC, first_seq, unit_price DESC NULLS FIRST, track_id
    ) = 1
)
SELECT picked.*, count(later.seq) AS later_rows,
    count(*) FILTER (enjoyed AND later.track_id = picked.track_id) > 0 AS track_hit,
    count(*) FILTER (enjoyed AND later.artist_name = picked.artist_name) > 0 AS artist_hit
FROM picked
LEFT JOIN (FROM marked WHERE NOT early) AS later
    ON later.user_id IS NOT DISTINCT FROM picked.user_id
GROUP BY ALL
