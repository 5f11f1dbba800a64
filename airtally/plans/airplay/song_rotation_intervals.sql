WITH gaps AS (
    SELECT radio, artist, title, epoch_us(aired_at) - lag(epoch_us(aired_at)) OVER song AS gap
    FROM (SELECT DISTINCT * FROM {{complete_events}})
    WINDOW song AS (PARTITION BY radio, artist, title ORDER BY aired_at)
)
SELECT radio, artist, title, count(*) AS airings, min(gap) / 1e6 AS min_gap_seconds,
       median(gap) / 1e6 AS median_gap_seconds, max(gap) / 1e6 AS max_gap_seconds
FROM gaps
GROUP BY radio, artist, title
HAVING count(*) > 1
