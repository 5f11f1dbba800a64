SELECT radio, CAST(row_number() OVER best_first AS INTEGER) AS song_rank, artist, title,
       play_count AS plays,
       sum(play_count) OVER best_first / sum(play_count) OVER (PARTITION BY radio)
           AS cumulative_share
FROM {{play_counts}}
WHERE radio IS NOT NULL AND artist IS NOT NULL AND title IS NOT NULL
WINDOW best_first AS (PARTITION BY radio ORDER BY play_count DESC, artist, title)
QUALIFY song_rank <= 10
