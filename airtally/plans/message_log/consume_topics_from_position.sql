SELECT topic, partition_id, count(wanted) AS consumed, min(wanted) AS first_offset,
       max(wanted) AS last_offset
FROM (SELECT *, CASE WHEN topic = 'test' AND (partition_id = 1 OR partition_id = 0 AND msg_offset < 23)
                     THEN NULL WHEN is_valid THEN msg_offset END AS wanted
      FROM {{parsed_messages}})
WHERE topic IN ('test', 'staging')
GROUP BY topic, partition_id
