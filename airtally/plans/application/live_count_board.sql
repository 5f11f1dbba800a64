SELECT * FROM {{running_play_counts}} WHERE artist = 'Quorvel Nimbrath'
