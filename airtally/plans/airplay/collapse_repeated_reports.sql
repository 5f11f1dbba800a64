WITH marked AS (
    SELECT *, aired_at > INTERVAL 4 MINUTE
              + lag(aired_at) OVER (PARTITION BY radio, artist, title ORDER BY aired_at) AS is_new
    FROM {{complete_events}}
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY radio, artist, title ORDER BY aired_at)
                  AS play
    FROM marked
)
SELECT radio, artist, title, min(aired_at) AS started_at, max(aired_at) AS last_report_at,
       count(*) AS reports
FROM numbered
GROUP BY radio, artist, title, play
