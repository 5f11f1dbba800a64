SELECT radio, artist, title, count(*) AS play_count
FROM broadcasts
GROUP BY radio, artist, title
