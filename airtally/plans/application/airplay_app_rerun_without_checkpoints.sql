SELECT radio, title, artist, play_count, origin
FROM (SELECT radio, title, artist, play_count, 'recount' AS origin, 1 AS precedence
      FROM {{play_counts}}
      WHERE artist = 'Quorvel Nimbrath' AND radio IS NOT NULL AND title IS NOT NULL
      UNION ALL SELECT radio, title, artist, play_count, 'topic', 2 FROM {{resumed_counts}}
      UNION ALL SELECT radio, title, artist, play_count, 'stored', 3 FROM stored_counts)
QUALIFY row_number() OVER (PARTITION BY radio, title, artist ORDER BY precedence) = 1
