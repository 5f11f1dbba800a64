WITH newer AS {{resumed_counts}}
SELECT * FROM newer
UNION ALL
SELECT radio, title, artist, play_count
FROM stored_counts ANTI JOIN newer USING (radio, title, artist)
