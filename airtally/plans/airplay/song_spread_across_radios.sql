WITH debuts AS (
    SELECT artist, title, radio, min(aired_at) AS debut_at
    FROM {{complete_events}}
    GROUP BY artist, title, radio
), placed AS (
    SELECT *, min(debut_at) OVER song AS first_at, cume_dist() OVER song AS share_reached
    FROM debuts
    WINDOW song AS (PARTITION BY artist, title ORDER BY debut_at)
)
SELECT artist, title, min(debut_at) AS premiere_at,
       first(radio ORDER BY debut_at, radio) AS premiere_radio, count(*) AS radios,
       count(*) FILTER (debut_at < first_at + INTERVAL 168 HOUR) AS radios_first_week,
       min(debut_at) FILTER (share_reached >= 0.5) AS half_reached_at
FROM placed
GROUP BY artist, title
