SELECT date_trunc('hour', aired_at) AS window_start, radio, count(*) AS plays,
       count(*) FILTER (artist = 'Quorvel Nimbrath') AS artist_plays
FROM {{timely_feed}}
GROUP BY window_start, radio
