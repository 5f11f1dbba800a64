SELECT radio, artist, title, count(DISTINCT partition_id) AS partitions, count(*) AS messages,
       last(play_count ORDER BY msg_offset, partition_id) AS count_by_offset,
       last(play_count ORDER BY msg_ts, msg_offset, partition_id) AS count_by_time
FROM {{topic_counts}}
GROUP BY radio, artist, title
HAVING partitions > 1
