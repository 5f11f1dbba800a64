SELECT radio, artist, title, count(*) FILTER (aired_at < TIMESTAMP '2025-01-20') AS recent_plays,
       max(aired_at) < TIMESTAMP '2025-01-20' AS dropped
FROM {{complete_events}}
WHERE aired_at >= TIMESTAMP '2025-01-13' AND aired_at < TIMESTAMP '2025-01-27'
GROUP BY radio, artist, title
HAVING recent_plays > 0
