SELECT radio, title, artist, s.play_count AS stored_count, m.play_count AS mirror_count,
       CASE WHEN m.radio IS NULL THEN 'only_stored'
            WHEN s.radio IS NULL THEN 'only_mirror'
            ELSE 'count_differs' END AS difference
FROM stored_counts AS s FULL JOIN mirror_counts AS m USING (radio, title, artist)
WHERE s.radio IS NULL OR m.radio IS NULL OR s.play_count IS DISTINCT FROM m.play_count
