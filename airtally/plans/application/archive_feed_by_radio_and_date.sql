WITH checked AS (
    SELECT *, aired_at IS NOT NULL AND trim(radio, ' ') <> '' AND trim(artist, ' ') <> ''
              AND trim(title, ' ') <> '' AS sound
    FROM {{feed_utc}}
)
SELECT radio, CAST(aired_at AS DATE) AS air_date, count(*) AS event_count,
       min(aired_at) AS first_aired_at, max(aired_at) AS last_aired_at
FROM (SELECT if(sound, radio, NULL) AS radio, if(sound, aired_at, NULL) AS aired_at FROM checked)
GROUP BY radio, air_date
