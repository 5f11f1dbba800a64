SELECT 'published_keys' AS output, count(*) AS row_count FROM {{batch_play_count_report}}
UNION ALL SELECT 'stored_counts', count(stored_count) FROM {{airplay_app_end_to_end}}
UNION ALL SELECT 'indexed_documents', count(*) FROM {{index_artist_broadcasts}}
UNION ALL SELECT 'unread_messages', 0
