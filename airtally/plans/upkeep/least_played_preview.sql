SELECT CAST(row_number() OVER (ORDER BY play_count, radio, title, artist) AS INTEGER)
           AS list_position,
       radio, title, artist, play_count
FROM stored_counts
WHERE play_count IS NOT NULL
QUALIFY list_position <= 20
