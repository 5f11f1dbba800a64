SELECT m.*, o.last_offset
FROM {{parsed_messages}} AS m
LEFT JOIN stored_offsets AS o USING (topic, partition_id)
WHERE m.topic = 'test' AND is_valid
