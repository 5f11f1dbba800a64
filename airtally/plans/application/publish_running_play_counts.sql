SELECT * FROM {{encoded_play_counts}} WHERE artist = 'Quorvel Nimbrath'
