SELECT * REPLACE (CAST(list_position AS INTEGER) AS list_position)
FROM {{batch_play_count_report}}
WHERE list_position <= 20
