WITH named AS (
    SELECT topic, partition_id, msg_offset, arg_max_null(f.value ->> '$', f.id) AS radio
    FROM {{parsed_messages}} AS m, json_each(m.body) AS f
    WHERE f.key = 'radio'
    GROUP BY ALL
), stored(store_name, radio) AS (
    SELECT 'broadcasts', radio FROM broadcasts
    UNION ALL SELECT 'live_broadcasts', radio FROM live_broadcasts
    UNION ALL SELECT 'topic_messages', radio
              FROM topic_messages LEFT JOIN named USING (topic, partition_id, msg_offset)
    UNION ALL SELECT 'index_documents', radio FROM index_documents
    UNION ALL SELECT 'stored_counts', radio FROM stored_counts
    UNION ALL SELECT 'mirror_counts', radio FROM mirror_counts
)
SELECT store_name, radio, count(*) AS rows_before,
       CASE WHEN radio IN ('ceznuvsyl am/fm', 'ophzynquo_fm') THEN 0 ELSE count(*) END AS rows_after
FROM stored
GROUP BY store_name, radio
