SELECT artist, count(*) FILTER (air_hour BETWEEN 0 AND 5) AS night_plays,
       count(*) FILTER (air_hour BETWEEN 6 AND 9) AS morning_plays,
       count(*) FILTER (air_hour BETWEEN 10 AND 15) AS daytime_plays,
       count(*) FILTER (air_hour BETWEEN 16 AND 19) AS drive_plays,
       count(*) FILTER (air_hour BETWEEN 20 AND 23) AS evening_plays,
       count(*) FILTER (air_hour IS NULL OR air_hour NOT BETWEEN 0 AND 23) AS unknown_plays,
       first(air_hour ORDER BY hour_plays DESC, air_hour) FILTER (air_hour BETWEEN 0 AND 23)
           AS peak_hour
FROM (SELECT *, count(*) OVER (PARTITION BY artist, air_hour) AS hour_plays FROM broadcasts)
WHERE artist IS NOT NULL
GROUP BY artist
