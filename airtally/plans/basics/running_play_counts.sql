SELECT radio, artist, title, count(*) AS play_count
FROM live_broadcasts
GROUP BY radio, artist, title
