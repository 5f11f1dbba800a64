WITH delivered AS (
    SELECT radio, artist, title,
           (rank() OVER (ORDER BY date_trunc('minute', landed_at)) - 1) * 3 // count(*) OVER () AS delivery
    FROM {{archive_utc}}
    WHERE artist = 'Quorvel Nimbrath'
), published AS (
    SELECT dense_rank() OVER (ORDER BY delivery) - 1 AS batch_id, radio, artist, title,
           sum(count(*)) OVER (PARTITION BY radio, title ORDER BY delivery) AS play_count
    FROM delivered
    GROUP BY delivery, radio, artist, title
)
SELECT batch_id, artist,
       CAST(1 + sum(sum(play_count)) OVER (ORDER BY batch_id) AS BIGINT) AS play_total,
       CAST(sum(play_count) AS BIGINT) AS added
FROM published
WHERE radio IS NOT NULL AND title IS NOT NULL
GROUP BY batch_id, artist
