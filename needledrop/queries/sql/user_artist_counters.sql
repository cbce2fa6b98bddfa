SELECT * FROM live_play_counts
