SELECT 'saved_artist_totals' AS table_name, count(*) = 0 AS is_empty, count(*) AS row_count,
       min(artist) AS first_key, first(play_total ORDER BY artist) AS first_amount
FROM saved_artist_totals
