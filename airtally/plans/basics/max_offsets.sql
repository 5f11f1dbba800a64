SELECT topic, partition_id, max(msg_offset) AS last_offset
FROM topic_messages
GROUP BY topic, partition_id
