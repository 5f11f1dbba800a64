SELECT topic, partition_id, msg_offset, msg_ts, ts_type, radio, artist, title, play_count
FROM {{topic_counts}}
