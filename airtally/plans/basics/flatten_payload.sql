SELECT radio, artist, title, play_count FROM {{parsed_messages}} WHERE is_valid
