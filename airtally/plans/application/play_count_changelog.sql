SELECT landing_week, radio, artist, title,
       CAST(sum(count(*)) OVER (PARTITION BY radio, artist, title ORDER BY landing_week) AS BIGINT)
           AS play_count
FROM (SELECT *, CAST(date_trunc('week', landed_at) AS DATE) AS landing_week FROM {{archive_utc}})
WHERE artist = 'Quorvel Nimbrath'
GROUP BY landing_week, radio, artist, title
