WITH offers AS (
    SELECT track_id, sum(action_score)::BIGINT AS popularity_score,
        (popularity_score * playable.unit_price)::DECIMAL(30, 2) AS revenue_score
    FROM scored_interactions JOIN playable USING (track_id)
    WHERE playable.unit_price IS NOT NULL
    GROUP BY track_id, playable.unit_price
    HAVING popularity_score > 0
), newcomers AS (
    SELECT user_id, count(*) AS interaction_count, list(track_id) AS seen
    FROM interactions
    GROUP BY user_id
    HAVING interaction_count < 10
)
SELECT user_id, interaction_count, offers.*
FROM newcomers JOIN offers ON NOT list_contains(seen, track_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY revenue_score DESC, track_id) = 1
