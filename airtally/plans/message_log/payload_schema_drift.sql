WITH found AS (
    SELECT topic, msg_ts, f.key AS field_name,
           CASE WHEN f.type = 'VARCHAR' THEN 'string'
                WHEN f.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(f.type)
                WHEN regexp_full_match(CAST(f.value AS VARCHAR), '-?[0-9]+') THEN 'integer'
                ELSE 'number' END AS json_type
    FROM {{parsed_messages}} AS m, json_each(m.body) AS f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY topic, partition_id, msg_offset, f.key)
)
SELECT topic, field_name, json_type, count(*) AS messages, min(msg_ts) AS first_seen_at,
       max(msg_ts) AS last_seen_at,
       (field_name IN ('radio', 'artist', 'title') AND json_type = 'string')
           OR (field_name = 'count' AND json_type = 'integer') AS declared
FROM found
GROUP BY topic, field_name, json_type
