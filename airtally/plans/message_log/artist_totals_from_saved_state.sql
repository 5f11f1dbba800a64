WITH added AS (
    SELECT artist, sum(play_count) AS amount, count(*) AS messages
    FROM {{topic_counts}}
    WHERE last_offset IS NULL OR msg_offset > last_offset
    GROUP BY artist
)
SELECT artist, TRY_CAST(coalesce(play_total, 1) + coalesce(amount, 0) AS BIGINT) AS play_total,
       coalesce(messages, 0) AS messages_added
FROM saved_artist_totals FULL JOIN added USING (artist)
