SELECT hex(msg_key) AS msg_key, hex(msg_value) AS msg_value, topic, partition_id, msg_offset,
       timezone('UTC', msg_ts) AS msg_ts, ts_type
FROM topic_messages
WHERE topic = 'test'
