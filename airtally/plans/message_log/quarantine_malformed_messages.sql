SELECT topic, partition_id, msg_offset,
       CASE WHEN msg_value IS NULL OR regexp_full_match(value_text, '[ \t\r\n]*') THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN radio IS NULL OR artist IS NULL OR title IS NULL OR count_text IS NULL
                THEN 'missing_field'
            ELSE 'bad_count' END AS reason,
       octet_length(msg_value) AS value_bytes
FROM {{parsed_messages}}
WHERE NOT is_valid
