SELECT radio, title, artist, play_count FROM stored_counts
