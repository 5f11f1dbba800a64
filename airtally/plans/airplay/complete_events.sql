SELECT radio, artist, title, aired_at
FROM {{archive_utc}}
WHERE radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL AND aired_at IS NOT NULL
