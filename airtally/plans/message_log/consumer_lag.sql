WITH partitions AS (
    SELECT topic, partition_id, last_offset, min(msg_offset) AS first_offset,
           max(msg_offset) AS end_offset,
           count(msg_offset) FILTER (last_offset IS NULL OR msg_offset > last_offset) AS pending,
           min(timezone('UTC', msg_ts)) FILTER (last_offset IS NULL OR msg_offset > last_offset)
               AS oldest_pending_at
    FROM topic_messages FULL JOIN stored_offsets USING (topic, partition_id)
    GROUP BY topic, partition_id, last_offset
)
SELECT *, CASE WHEN end_offset IS NULL THEN 'no_messages'
               WHEN last_offset IS NULL THEN 'no_offset'
               WHEN last_offset > end_offset THEN 'ahead'
               WHEN last_offset < first_offset - 1 THEN 'expired'
               WHEN pending > 0 THEN 'behind'
               ELSE 'current' END AS lag_state
FROM partitions
