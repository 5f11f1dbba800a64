SELECT radio, artist, title, min(landed_at) AS first_landed_at, count(*) AS plays
FROM {{feed_utc}} AS feed ANTI JOIN stored_counts USING (radio, artist, title)
WHERE radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL
GROUP BY radio, artist, title
