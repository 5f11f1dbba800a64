SELECT radio, artist, title, play_count FROM mirror_counts
