SELECT air_date, radio, artist, count(*) AS plays,
       count(*) FILTER (landed_at < TIMESTAMP '2025-01-20') AS plays_before,
       max(max(landed_at)) OVER (PARTITION BY air_date) >= TIMESTAMP '2025-01-20' AS date_refreshed
FROM (SELECT *, CAST(aired_at AS DATE) AS air_date FROM {{archive_utc}})
WHERE air_date IS NOT NULL
GROUP BY air_date, radio, artist
