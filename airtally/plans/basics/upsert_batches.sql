SELECT * FROM {{upsert_counts_row_by_row}}
