SELECT artist, title, count(*) FILTER (aired_at < TIMESTAMP '2025-01-20') / 4 AS baseline_plays,
       count(*) FILTER (aired_at >= TIMESTAMP '2025-01-20') AS actual_plays
FROM {{archive_utc}}
WHERE artist IS NOT NULL AND title IS NOT NULL
  AND aired_at >= TIMESTAMP '2024-12-23' AND aired_at < TIMESTAMP '2025-01-27'
GROUP BY artist, title
HAVING baseline_plays > 0
