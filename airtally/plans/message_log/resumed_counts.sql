SELECT radio, title, artist, arg_max(play_count, (msg_offset, partition_id)) AS play_count
FROM {{topic_counts}}
WHERE last_offset IS NULL OR msg_offset >= last_offset
GROUP BY radio, title, artist
