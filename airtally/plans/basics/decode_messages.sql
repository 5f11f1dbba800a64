SELECT topic, partition_id, msg_offset, if(fits, radio, NULL) AS radio,
       if(fits, artist, NULL) AS artist, if(fits, title, NULL) AS title, play_count
FROM (SELECT *, count_text IS NULL OR play_count IS NOT NULL AS fits FROM {{parsed_messages}})
