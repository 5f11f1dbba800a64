SELECT topic, partition_id, msg_offset, timezone('UTC', msg_ts) AS msg_ts,
       octet_length(msg_value) AS value_bytes,
       if(msg_key IS NULL, 0, count(*) OVER same_key - 1) AS superseded
FROM topic_messages
WINDOW same_key AS (PARTITION BY topic, partition_id, msg_key)
QUALIFY msg_key IS NULL OR (msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL)
