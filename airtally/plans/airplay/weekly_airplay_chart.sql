WITH songs AS (
    SELECT CAST(date_trunc('week', aired_at) AS DATE) AS week_start, artist, title,
           count(*) AS plays, count(DISTINCT radio) AS radios
    FROM {{archive_utc}}
    WHERE aired_at IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL
    GROUP BY week_start, artist, title
), chart AS (
    SELECT week_start,
           CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, title)
                AS INTEGER) AS chart_position,
           artist, title, plays, radios
    FROM songs
    QUALIFY chart_position <= 40
)
SELECT c.*, p.chart_position AS previous_position,
       count(*) OVER (PARTITION BY c.artist, c.title ORDER BY c.week_start) AS weeks_on_chart
FROM chart AS c
LEFT JOIN chart AS p
    ON p.artist = c.artist AND p.title = c.title AND p.week_start = c.week_start - 7
