SELECT *,
    CASE action_type WHEN 'like' THEN 3 WHEN 'play' THEN 1 WHEN 'skip' THEN -1
        WHEN 'dislike' THEN -3 ELSE 0 END AS action_score,
    (try_cast(unit_price::VARCHAR AS DECIMAL(24, 12)) * 1000000000000)::HUGEINT AS price_picos
FROM interactions
