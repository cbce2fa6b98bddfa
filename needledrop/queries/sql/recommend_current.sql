SELECT * EXCLUDE (place) FROM ranked_candidates WHERE place = 1
