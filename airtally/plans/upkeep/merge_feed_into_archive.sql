SELECT radio, artist, title, aired_at, min(landed_at) AS landed_at, count(*) AS feed_rows
FROM {{feed_utc}} AS feed ANTI JOIN {{archive_utc}} AS filed USING (radio, artist, title, aired_at)
WHERE radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL AND aired_at IS NOT NULL
GROUP BY radio, artist, title, aired_at
