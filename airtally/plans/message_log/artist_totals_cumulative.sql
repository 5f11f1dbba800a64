SELECT artist, TRY_CAST(sum(play_count) AS BIGINT) AS play_total, count(*) AS radio_titles
FROM {{upsert_counts_from_topic}}
GROUP BY artist
