SELECT unnest(['append', 'update', 'complete']) AS output_mode, artist, play_total
FROM (SELECT artist, TRY_CAST(sum(play_count) AS BIGINT) AS play_total
      FROM {{topic_counts}} GROUP BY artist)
