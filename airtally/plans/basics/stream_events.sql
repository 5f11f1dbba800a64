SELECT * FROM {{feed_utc}}
