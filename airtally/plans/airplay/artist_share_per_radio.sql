SELECT *, artist_plays / total_plays AS airplay_share,
       rank() OVER (ORDER BY artist_plays DESC) AS radio_rank
FROM (SELECT radio, count(*) AS total_plays,
             count(*) FILTER (artist = 'Quorvel Nimbrath') AS artist_plays,
             count(DISTINCT title) FILTER (artist = 'Quorvel Nimbrath') AS artist_titles
      FROM broadcasts
      WHERE radio IS NOT NULL
      GROUP BY radio)
