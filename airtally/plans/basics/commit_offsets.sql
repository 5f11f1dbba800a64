SELECT * FROM {{max_offsets}} WHERE topic = 'test'
