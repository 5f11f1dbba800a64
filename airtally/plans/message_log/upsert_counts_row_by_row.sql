WITH newer AS {{upsert_counts_from_topic}}
SELECT * FROM newer
UNION ALL
SELECT radio, title, artist, play_count
FROM mirror_counts ANTI JOIN newer USING (radio, title, artist)
