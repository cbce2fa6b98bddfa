SELECT user_id, place, * EXCLUDE (user_id, place) FROM ranked_candidates WHERE place <= 5
