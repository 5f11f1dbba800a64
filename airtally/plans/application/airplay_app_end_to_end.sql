SELECT radio, artist, title, nullif(count(*) FILTER (NOT is_live), 0) AS stored_count,
       count(*) FILTER (is_live) AS documents
FROM (SELECT radio, artist, title, false AS is_live
      FROM broadcasts WHERE radio IS NOT NULL AND title IS NOT NULL
      UNION ALL
      SELECT radio, artist, title, true FROM live_broadcasts)
WHERE artist = 'Quorvel Nimbrath'
GROUP BY radio, artist, title
