SELECT payload FROM {{encoded_play_counts}}
