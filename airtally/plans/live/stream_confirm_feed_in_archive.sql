SELECT f.radio, f.artist, f.title, f.aired_at AS feed_aired_at, a.aired_at AS archive_aired_at,
       a.landed_at AS confirmed_at
FROM {{timely_feed}} AS f
LEFT JOIN (SELECT * FROM {{archive_utc}}
           WHERE aired_at <= landed_at AND landed_at < aired_at + INTERVAL 72 HOUR) AS a
    ON a.radio = f.radio AND a.artist = f.artist AND a.title = f.title
   AND a.aired_at BETWEEN f.aired_at - INTERVAL 2 MINUTE AND f.aired_at + INTERVAL 2 MINUTE
WHERE f.radio IS NOT NULL AND f.artist IS NOT NULL AND f.title IS NOT NULL
