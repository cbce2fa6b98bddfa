SELECT play.action_id, play.user_id, play.track_id,
    answer.action_id AS reaction_id, answer.action_type AS reaction,
    epoch_us(answer.acted_at) - epoch_us(play.acted_at) AS reaction_micros
FROM player_actions AS play
LEFT JOIN player_actions AS answer
    ON answer.user_id = play.user_id AND answer.track_id = play.track_id
    AND answer.action_type IN ('like', 'dislike', 'skip')
    AND epoch_us(answer.acted_at) >= epoch_us(play.acted_at)
    AND epoch_us(answer.acted_at) <= epoch_us(play.acted_at) + 600000000
WHERE play.action_type = 'play' AND play.user_id IS NOT NULL AND play.track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY play.action_id ORDER BY reaction_micros, reaction_id) = 1
