SELECT * FROM {{upsert_counts_from_topic}}
