WITH known AS (
    SELECT topic, partition_id, CAST(last_offset AS HUGEINT) AS last_offset
    FROM stored_offsets
    FULL JOIN (SELECT DISTINCT topic, partition_id FROM topic_messages) USING (topic, partition_id)
), listed AS (
    SELECT topic, count(*) AS partition_count, count(last_offset) > 0 AS resumes,
           string_agg(format('"{}":{}', partition_id, coalesce(last_offset, -2)), ','
                      ORDER BY partition_id) AS at_stored,
           string_agg(format('"{}":{}', partition_id, coalesce(last_offset + 1, -2)), ','
                      ORDER BY partition_id) AS after_stored
    FROM known
    GROUP BY topic
)
SELECT topic, partition_count,
       if(resumes, '{' || to_json(topic) || ':{' || at_stored || '}}', 'earliest')
           AS start_at_stored,
       if(resumes, '{' || to_json(topic) || ':{' || after_stored || '}}', 'earliest')
           AS start_after_stored
FROM listed
