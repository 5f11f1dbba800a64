SELECT 'stored_counts' AS table_name, count(*) = 0 AS is_empty, count(*) AS row_count,
       first(radio || '|' || title || '|' || artist ORDER BY radio, title, artist) AS first_key,
       first(play_count ORDER BY radio, title, artist) AS first_amount
FROM stored_counts
UNION ALL
SELECT 'mirror_counts', count(*) = 0, count(*),
       first(radio || '|' || title || '|' || artist ORDER BY radio, title, artist),
       first(play_count ORDER BY radio, title, artist)
FROM mirror_counts
UNION ALL
SELECT 'stored_offsets', count(*) = 0, count(*),
       first(topic || '|' || partition_id ORDER BY topic, partition_id),
       first(last_offset ORDER BY topic, partition_id)
FROM stored_offsets
