SELECT radio, artist, title, count(*) FILTER (landed_at < TIMESTAMP '2025-01-01') AS count_at_stop,
       count(*) AS play_count, max(landed_at) >= TIMESTAMP '2025-01-01' AS emitted_again
FROM {{archive_utc}}
GROUP BY radio, artist, title
