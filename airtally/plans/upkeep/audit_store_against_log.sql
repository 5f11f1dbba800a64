WITH expected AS (
    SELECT radio, title, artist, arg_max(play_count, (msg_offset, partition_id)) AS expected_count
    FROM {{topic_counts}}
    WHERE msg_offset <= last_offset
    GROUP BY radio, title, artist
)
SELECT radio, title, artist, expected_count, play_count AS stored_count,
       CASE WHEN play_count IS NULL THEN 'missing'
            WHEN play_count < expected_count THEN 'lower'
            ELSE 'higher' END AS finding
FROM expected LEFT JOIN stored_counts USING (radio, title, artist)
WHERE play_count IS DISTINCT FROM expected_count
