SELECT radio, artist, title, aired_at, max(all_artists) AS all_artists
FROM {{timely_feed}}
GROUP BY radio, artist, title, aired_at
