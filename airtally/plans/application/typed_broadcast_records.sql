SELECT epoch_us(date_trunc('second', aired_at)) // 1000000 AS epoch_seconds, human_date, air_year,
       air_month, air_day, air_hour, air_minute, artist, all_artists, title, radio
FROM {{feed_utc}}
