SELECT track_id,
    count(*) FILTER (action_type = 'play') AS plays,
    count(*) FILTER (action_type = 'like') AS likes,
    count(*) FILTER (action_type = 'skip') AS skips,
    count(*) FILTER (action_type = 'dislike') AS dislikes,
    count(*) - plays - likes - skips - dislikes AS other_actions,
    count(DISTINCT nullif(user_id, '')) AS distinct_users,
    (plays + likes) / nullif(plays + likes + skips + dislikes, 0) AS approval_rate
FROM interactions
WHERE track_id IS NOT NULL
GROUP BY track_id
