SELECT * FROM {{scan_events}} WHERE artist = 'Quorvel Nimbrath'
