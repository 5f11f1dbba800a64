WITH steps AS (
    SELECT topic, partition_id, msg_offset, last_offset,
           coalesce(lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset),
                    last_offset) AS earlier
    FROM topic_messages LEFT JOIN stored_offsets USING (topic, partition_id)
)
SELECT topic, partition_id, earlier + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - 1 - earlier AS missing,
       greatest(msg_offset - 1 - greatest(earlier, last_offset), 0) AS unread
FROM steps
WHERE earlier < msg_offset - 1
