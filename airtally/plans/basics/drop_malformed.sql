SELECT topic, partition_id, msg_offset FROM {{parsed_messages}} WHERE is_valid
