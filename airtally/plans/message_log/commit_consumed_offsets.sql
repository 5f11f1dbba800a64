SELECT topic, partition_id, max(last_offset) AS last_offset
FROM (SELECT topic, partition_id, last_offset FROM stored_offsets
      UNION ALL
      SELECT topic, partition_id, msg_offset FROM {{parsed_messages}} WHERE is_valid)
GROUP BY topic, partition_id
