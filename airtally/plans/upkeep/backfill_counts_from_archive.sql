SELECT radio, title, artist, coalesce(r.play_count, s.play_count) AS play_count,
       s.play_count AS previous_count,
       CASE WHEN s.radio IS NULL THEN 'inserted'
            WHEN r.radio IS NULL THEN 'kept'
            WHEN r.play_count = s.play_count THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (SELECT * FROM {{play_counts}}
      WHERE radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL) AS r
FULL JOIN stored_counts AS s USING (radio, title, artist)
