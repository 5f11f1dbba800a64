WITH steps AS (
    SELECT partition_id, msg_offset, radio, artist, title, play_count,
           lag(play_count) OVER history AS earlier, lead(play_count) OVER history AS later
    FROM {{topic_counts}}
    WINDOW history AS (PARTITION BY radio, artist, title ORDER BY msg_offset, partition_id)
)
SELECT * EXCLUDE (earlier, later), try(play_count - coalesce(earlier, 0)) AS delta,
       CASE WHEN earlier IS NULL THEN 'first'
            WHEN play_count > earlier THEN 'increase'
            WHEN play_count = earlier THEN 'repeat'
            ELSE 'decrease' END AS change_kind,
       later IS NULL AS is_current
FROM steps
