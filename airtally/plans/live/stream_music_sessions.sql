WITH marked AS (
    SELECT radio, artist, aired_at,
           aired_at > lag(aired_at) OVER (PARTITION BY radio ORDER BY aired_at) + INTERVAL 15 MINUTE
               AS after_pause
    FROM {{timely_feed}}
    WHERE radio IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY radio ORDER BY aired_at) AS stretch
    FROM marked
)
SELECT radio, min(aired_at) AS started_at, max(aired_at) AS last_aired_at, count(*) AS plays,
       count(*) FILTER (artist = 'Quorvel Nimbrath') AS artist_plays
FROM numbered
GROUP BY radio, stretch
