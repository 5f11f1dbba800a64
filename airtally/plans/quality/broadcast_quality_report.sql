SELECT radio, count(*) AS total_rows, count(*) FILTER (aired_at IS NULL) AS no_time,
       count(*) FILTER (coalesce(trim(artist, ' '), '') = '') AS no_artist,
       count(*) FILTER (coalesce(trim(title, ' '), '') = '') AS no_title,
       count(*) FILTER (aired_at > landed_at) AS dated_ahead,
       count(*) FILTER (landed_at > aired_at + INTERVAL 48 HOUR) AS late_rows,
       count(*) - count(DISTINCT (aired_at, title, artist, human_date, air_hour, air_minute,
                                  all_artists, air_year, air_month, air_day)) AS repeats
FROM {{archive_utc}}
GROUP BY radio
