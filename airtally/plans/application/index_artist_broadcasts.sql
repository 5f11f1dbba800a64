SELECT * EXCLUDE (landed_at) FROM {{feed_utc}} WHERE artist = 'Quorvel Nimbrath'
