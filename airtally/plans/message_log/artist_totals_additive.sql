SELECT artist, TRY_CAST(1 + sum(play_count) AS BIGINT) AS play_total
FROM {{topic_counts}}
GROUP BY artist
