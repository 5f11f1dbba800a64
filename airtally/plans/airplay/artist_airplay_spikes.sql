WITH daily AS (
    SELECT artist, CAST(aired_at AS DATE) AS air_date, count(*) AS plays
    FROM {{archive_utc}}
    WHERE artist IS NOT NULL AND aired_at IS NOT NULL
    GROUP BY artist, air_date
), compared AS (
    SELECT d.artist, d.air_date, d.plays, CAST(coalesce(sum(p.plays), 0) AS BIGINT) AS prior_plays
    FROM daily AS d
    LEFT JOIN daily AS p ON p.artist = d.artist AND d.air_date - p.air_date BETWEEN 1 AND 7
    GROUP BY d.artist, d.air_date, d.plays
)
SELECT *, 7 * plays / nullif(prior_plays, 0) AS lift
FROM compared
WHERE plays >= 5 AND 7 * plays >= 3 * prior_plays
  AND air_date - (SELECT min(air_date) FROM daily) >= 7
