SELECT radio, title, artist, arg_max(play_count, (msg_offset, partition_id)) AS play_count
FROM {{topic_counts}}
GROUP BY radio, title, artist
