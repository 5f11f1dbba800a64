SELECT topic, partition_id, date_trunc('hour', msg_ts) AS hour_start, count(*) AS messages,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (NOT is_valid) AS malformed,
       count(*) FILTER (is_valid AND msg_offset > first_sent) AS resent
FROM (SELECT *, min(msg_offset) OVER (PARTITION BY topic, partition_id, msg_value) AS first_sent
      FROM {{parsed_messages}})
GROUP BY topic, partition_id, hour_start
