SELECT topic, partition_id, msg_offset
FROM topic_messages LEFT JOIN stored_offsets USING (topic, partition_id)
WHERE topic = 'test' AND (last_offset IS NULL OR msg_offset > last_offset)
