SELECT * EXCLUDE (cents), cents / 100 AS avg_price, popularity_score * cents / 100 AS revenue_score
FROM archive_track_totals
