SELECT ['radio_artist', 'radio', 'artist', 'all'][grouping(radio, artist) + 1] AS grain,
       radio, artist, count(*) AS plays, count(DISTINCT title) AS titles
FROM broadcasts
GROUP BY CUBE (radio, artist)
