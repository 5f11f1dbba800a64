SELECT topic, partition_id,
       coalesce(min(msg_offset) FILTER (msg_ts >= TIMESTAMPTZ '2025-01-20 00:00:00+00') - 1,
                max(msg_offset)) AS last_offset
FROM topic_messages
GROUP BY topic, partition_id
